"""JSON result files: loaded once, damaged ones reported.  The files are made up for the test."""

import json

from loomstat.plans.result_files import load_result_files, read_result_files
from loomstat.sources import versioned as V
from loomstat.sources.tables import read_table


def _deliver(folder, name, text):
    path = folder / f"source_file={name}"
    path.mkdir(parents=True)
    (path / "rows.json").write_text(text)


def test_files_load_once_and_damaged_ones_are_named(spark, small_dir, tmp_path):
    schema = read_table(spark, small_dir, "garment_scores").schema
    folder, table = tmp_path / "files", str(tmp_path / "documents")
    assert load_result_files(spark, str(folder), schema, table).isEmpty()

    def row(key, name, score):
        return {"md5_id": key, "source_file": name, "impacts": {"ecs": score}}

    _deliver(folder, "a", json.dumps([row("k1", "a", 1.0), row("k1", "a", 2.0), row("k2", "a", None)]))
    _deliver(folder, "b", '[{"md5_id":')
    for _ in range(2):
        report = load_result_files(spark, str(folder), schema, table).drop("last_scored_at")
        assert sorted(map(tuple, report.collect())) == [
            ("a", True, 3, 2, 2, 1.5), ("b", False, 0, 0, 0, None)]
    _deliver(folder, "c", json.dumps([row("k1", "c", 3.0), row("k3", "c", 5.0)]))
    report = load_result_files(spark, str(folder), schema, table).where("source_file = 'c'")
    assert tuple(report.first())[:6] == ("c", True, 2, 2, 1, 4.0)
    stored = {r["md5_id"]: (r["ecs"], r["delivered_rows"]) for r in V.read_current(
        spark, table).select("md5_id", "impacts.ecs", "delivered_rows").collect()}
    assert stored == {"k1": (3.0, 3), "k2": (None, 1), "k3": (5.0, 1)}


def test_files_with_an_element_per_line_are_read_by_lines(spark, tmp_path):
    one, two = '{"md5_id": "k1"}', '{"md5_id": "k2, ]"}'
    good = {"after": f"[\n{one},\n{two}\n]\n", "before": f"[{one}\n,{two}\n]", "none": "[\n]"}
    spread = {"spread": '[{"md5_id":\n "k1"},\n {"md5_id": "k2"}]'}
    damaged = {"open": f"[{one}\n,{two}\n", "gap": f"[{one}\n{two}]", "turned": f"]\n{one}\n["}
    for name, text in (good | spread | damaged).items():
        _deliver(tmp_path, name, text)
    files, texts = read_result_files(spark, str(tmp_path))
    assert dict(map(tuple, files.collect())) == {
        **dict.fromkeys(good | spread, True), **dict.fromkeys(damaged, False)}
    found = [(r.source_file, json.loads(r.value)) for r in texts.collect()]
    assert sorted(sum((v for f, v in found if f == "after"), []), key=str) == [
        json.loads(one), json.loads(two)]
    assert max(len(v) for f, v in found if f in good) == 1
    assert [len(v) for f, v in found if f == "spread"] == [2]
