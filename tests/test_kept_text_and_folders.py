"""Tables stored as part files, text kept exactly, and empty mass ranges."""

import os
from loomstat.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA
from loomstat.sources.exchange import read_features_csv, write_features_csv


def test_feature_csv_keeps_blanks_quotes_and_line_breaks(spark, tmp_path):
    schema = FEATURE_SCHEMA if not isinstance(FEATURE_SCHEMA, str) else spark.createDataFrame(
        [], FEATURE_SCHEMA).schema
    values = [' tshirt ', 'a\nb', 'say "x", y']
    rows = [tuple(v if f.dataType.simpleString() == "string" else None for f in schema)
            for v in values]
    write_features_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    back = read_features_csv(spark, str(tmp_path / "csv")).select(*FEATURE_COLUMNS).collect()
    assert sorted(map(str, back)) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
