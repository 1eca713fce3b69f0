r"""Personal data in texts: patterns propose spans, checksums confirm them, context words decide.

All work is done by built-in text functions.  A text split by a pattern gives the gaps between its
matches, so gaps and matches together give every match's place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstat.llm.text import text_or_empty

CONTEXT_CHARS = 40
MIN_SCORE = 0.5
_BLOCK = 128  # matches that are placed together
_NEAR = CONTEXT_CHARS // 2  # matches beside one that can reach into its context; each has two characters or more


@dataclass(frozen=True)
class Kind:
    """`score` is what a confirmed match has by itself; `context` words nearby add 0.4 to it."""
    name: str
    pattern: str
    confirm: object = None
    score: float = 1.0
    context: str = ""
    hint: str = ""  # a cheap test that every text with a match passes


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn check."""
    doubled = F.lit("0246813579")  # digit sum of twice the digit
    total = F.aggregate(
        F.sequence(F.lit(1), F.char_length(digits)), F.lit(0),
        lambda s, i: s + F.when(i % 2 == 1, F.substring(digits, -i, F.lit(1)).cast("int"))
        .otherwise(F.substring(doubled, F.substring(digits, -i, F.lit(1)).cast("int") + 1,
                               F.lit(1)).cast("int")))
    return total % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number leaves 1 when divided by 97."""
    plain = F.upper(F.regexp_replace(account, " ", ""))
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(
        c == "", rest).when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97)) == 1


def _card(value: Column) -> Column:
    return F.when(F.char_length(_digits(value)).between(13, 19), luhn(_digits(value))).otherwise(
        False)


def _ip(value: Column) -> Column:
    return F.forall(F.split(value, "[.]"), lambda part: F.regexp_like(
        part, F.lit("^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])$")))


def _start(chars: str) -> str:
    """Matches begin where a run of `chars` does, or where the last match ended; starting inside a
    run finds nothing more and takes quadratic time."""
    return rf"(?:(?<![{chars}])|\G)[{chars}]++"


_SECRET = r"(?i)(?<![a-z])(?:token|secret|password|credentials?|bearer|(?:api|access|private)[ _-]?key)(?![a-z])"

KINDS = (
    Kind("email", _start("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hint="@"),
    Kind("ip", _start("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++", _ip),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda v: F.char_length(_digits(v)).between(9, 15), hint="+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
         r"(?![A-Za-z0-9])", mod_97, 0.6, r"(?i)\b(?:iban|bank|account|konto|compte|cuenta)\b"),
    Kind("ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         score=0.3, context=r"(?i)\b(?:ssn|social security|taxpayer|insurance number)\b"),
    Kind("access_key", r"(?<![A-Za-z0-9_-])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}"
         r"|xox[abprs]-[0-9]++-[A-Za-z0-9-]{10,}+|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9_-])",
         score=0.6, context=_SECRET),
    # Any long mix of letters and digits may be a key; only words nearby tell.
    Kind("secret", r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])"
         r"[A-Za-z0-9_+/=-]{20,}+", score=0.3, context=_SECRET),
    Kind("password", r"(?i)(?<![a-z])(?:password|passwd|passphrase|pwd)[\"']?\x20?[:=]\x20?[\"']?"
         r"(?=[^\s\"'0-9]*+[0-9])[^\s\"']{6,}+"),
)


def _once(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _with_context(pairs: Column) -> Column:
    """Adds `near`: each match with up to `CONTEXT_CHARS` characters on both sides.

    They come from the gaps and matches beside it, since cutting them from the text would walk through the
    whole text for every match.
    """
    def ends(pair: Column) -> Column:
        both = F.concat(pair["gap"], F.coalesce(pair["match"], F.lit("")))
        return F.struct(pair["match"].alias("match"), pair["gap"].alias("gap"),
                        F.right(both, F.lit(CONTEXT_CHARS)).alias("last"),
                        F.left(both, F.lit(CONTEXT_CHARS)).alias("first"))

    def joined(parts: Column, field: str) -> Column:
        return F.array_join(F.transform(parts, lambda p: p[field]), "")

    def near(parts: Column, pair: Column, i: Column) -> Column:
        earlier = F.slice(parts, F.greatest(i - _NEAR, F.lit(0)) + 1, F.least(i, F.lit(_NEAR)))
        before = F.concat(joined(earlier, "last"), F.right(pair["gap"], F.lit(CONTEXT_CHARS)))
        after = joined(F.slice(parts, i + 2, F.lit(_NEAR + 1)), "first")
        return F.concat(F.right(before, F.lit(CONTEXT_CHARS)), pair["match"],
                        F.left(after, F.lit(CONTEXT_CHARS)))

    return _once(F.transform(pairs, ends), lambda parts: F.transform(parts, lambda pair, i: F.struct(
        pair["gap"].alias("gap"), pair["match"].alias("match"), near(parts, pair, i).alias("near"))))


def _placed(pairs: Column) -> Column:
    """(match, near, start, end) of every match.

    Each place follows from the one before.  Matches are placed in blocks and the blocks then moved, since
    adding them to one growing array would copy it for every match.
    """
    item = "struct<match:string,near:string,start:int,end:int>"

    def moved(match: Column, near: Column, start: Column, end: Column) -> Column:
        return F.struct(match.alias("match"), near.alias("near"), start.alias("start"), end.alias("end"))

    def place(done: Column, pair: Column) -> Column:
        before = F.when(F.size(done) == 0, 0).otherwise(F.element_at(done, -1)["end"])
        start = before + F.char_length(pair["gap"])
        return F.concat(done, F.array(moved(pair["match"], pair["near"], start, start + F.char_length(
            F.coalesce(pair["match"], F.lit(""))))))

    def move(state: Column, block: Column) -> Column:
        at = state["at"]
        here = F.transform(block, lambda m: moved(m["match"], m["near"], m["start"] + at, m["end"] + at))
        return F.struct(F.concat(state["done"], F.array(here)).alias("done"),
                        (at + F.element_at(block, -1)["end"]).alias("at"))

    blocks = _once(pairs, lambda whole: F.transform(
        F.sequence(F.lit(1), F.size(whole), F.lit(_BLOCK)),
        lambda at: F.aggregate(F.slice(whole, at, F.lit(_BLOCK)), F.array().cast(f"array<{item}>"), place)))
    start = F.struct(F.array().cast(f"array<array<{item}>>").alias("done"), F.lit(0).alias("at"))
    return F.filter(F.aggregate(blocks, start, move, lambda state: F.flatten(state["done"])),
                    lambda m: m["match"].isNotNull())


def matches(text: Column, kind: Kind) -> Column:
    """All confirmed matches of a kind, left to right, as an array of (kind, start, end, score).

    Places count code points; `end` is exclusive.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), found.alias("match"))
    pairs = _with_context(pairs) if kind.context else F.transform(pairs, lambda p: F.struct(
        p["gap"].alias("gap"), p["match"].alias("match"), F.lit(None).cast("string").alias("near")))
    placed = _placed(pairs)
    if kind.confirm:
        placed = F.filter(placed, lambda m: kind.confirm(m["match"]))

    def scored(m: Column) -> Column:
        score = F.lit(kind.score)
        if kind.context:
            score = score + F.when(F.regexp_like(m["near"], F.lit(kind.context)), 0.4).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), m["start"].alias("start"),
                        m["end"].alias("end"), score.alias("score"))

    spans = F.filter(F.transform(placed, scored), lambda s: s["score"] >= MIN_SCORE)
    possible = text.contains(kind.hint) if kind.hint else F.regexp_like(text, F.lit("[0-9]"))
    return F.when(possible, spans).otherwise(
        F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>"))


def find_personal_data(docs: DataFrame, text: str = "text",
                       kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Adds one array of spans per kind, named `<kind>_spans`.  A null text has none."""
    return docs.withColumns({f"{k.name}_spans": matches(text_or_empty(text), k) for k in kinds})


def redact(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """`text` with every confirmed span replaced by its kind in brackets.

    Where spans of two kinds overlap, the one that starts first counts, then the longer one.
    """
    spans = F.array_sort(
        F.concat(*[matches(text_or_empty(text), k) for k in kinds]),
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
        .otherwise(b["end"] - a["end"]))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, lambda s, m: F.when(m["start"] < s["at"], s).otherwise(F.struct(
        F.concat(s["out"], F.substring(text_or_empty(text), s["at"] + 1, m["start"] - s["at"]),
                 F.lit("["), m["kind"], F.lit("]")).alias("out"), m["end"].alias("at"))))
    return F.concat(done["out"], F.substring(text_or_empty(text), done["at"] + 1, F.lit(1 << 30)))


def span_list(*spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(F.concat(*spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
