"""Parsing raw passenger CSV lines into typed rows and classifier features.

Lines are split on commas outside double quotes; a quoted field loses its
outer quotes and ``""`` inside it becomes ``"``.  Text before
or after the quotes belongs to the field, which then stays as written, and a
quote that is never closed reaches to the end of the line.  Each line is split
once, by a native expression whose possessive quantifiers keep it linear in the
line length.  Header lines (first field ``PassengerId``) are dropped wherever they
occur; other lines that do not parse are quarantined with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiffle.functions.scalar import binary_encode, fill_missing, is_integer_text, is_number_text
from skiffle.sources.tables import table_replace

HEADER_FIRST_FIELD = "PassengerId"
# One field: a leading comma, then any run of plain text and quoted text.
_FIELD = r',((?:[^",]++|"[^"]*+"|"[^"]*+\z)*+)'
MIN_FIELDS = 6
KNOWN_OUTCOMES = ("0", "1")
UNKNOWN_OUTCOMES = ("?", "")
# The fields of a passenger line in file order, with the types a full load declares.
PASSENGER_FIELDS = {
    "PassengerId": "bigint", "Outcome": "double", "Class": "double", "Name": "string", "Sex": "string", "Age": "double",
    "Companions": "bigint", "Dependents": "bigint", "Ticket": "string", "Fare": "double", "Berth": "string", "Port": "string",
}
FEATURES = ["pclass", "sex_code", "age"]


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_fields(line: Column | str) -> Column:
    """The line's fields as an array of strings, outer quotes removed."""
    c = F.col(line) if isinstance(line, str) else line
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1), _unquote)


def _checked(lines: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Split every line and tag it: ``status`` is ``header``, ``ok`` or the first failed check.

    ``outcomes`` are the texts allowed as outcome.
    """
    fields = split_fields("line")
    # Through explode, the filters on the fields cannot pull copies of the split below it.
    parsed = lines.select("line_id", "line", F.explode(F.array(fields)).alias("f"))
    f = F.col("f")
    f0, f1, f2, f5 = (F.get(f, i) for i in (0, 1, 2, 5))
    status = (
        F.when(f0 == F.lit(HEADER_FIRST_FIELD), F.lit("header"))
        .when(F.size(f) < MIN_FIELDS, F.lit("too_few_fields"))
        .when(~is_integer_text(f0), F.lit("bad_passenger_id"))
        .when(~f1.isin(*outcomes), F.lit("bad_label"))
        .when(~is_number_text(f2), F.lit("bad_class"))
        .when((f5 != F.lit("")) & ~is_number_text(f5), F.lit("bad_age"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("status", status)


def tag_lines(lines: DataFrame) -> DataFrame:
    """Split every line and tag it: ``status`` is ``header``, ``ok`` or a quarantine reason."""
    return _checked(lines, KNOWN_OUTCOMES)


def _typed(checked: DataFrame, *more: str) -> DataFrame:
    """Typed fields of checked lines; fields that do not convert are null."""
    f = [F.get(F.col("f"), i) for i in range(MIN_FIELDS)]
    return checked.select(
        "line_id",
        f[0].try_cast("bigint").alias("passenger_id"),
        f[1].try_cast("double").alias("label"),
        f[2].try_cast("double").alias("pclass"),
        f[3].alias("name"),
        f[4].alias("sex"),
        f[5].try_cast("double").alias("age"),
        *more,
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Well-formed passenger lines as typed fields (repeats kept, no trimming)."""
    return _typed(tag_lines(lines).where(F.col("status") == "ok"))


def unlabelled_lines(lines: DataFrame) -> DataFrame:
    """Passenger lines that are well formed except for an outcome of ``?`` or none; their label is null."""
    return _typed(_checked(lines, UNKNOWN_OUTCOMES).where(F.col("status") == "ok"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor well formed, with ``line_id``, ``line`` and ``reason``."""
    t = tag_lines(lines).where(~F.col("status").isin("ok", "header"))
    return t.select("line_id", "line", F.col("status").alias("reason"))


def split_lines(lines: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed passengers and quarantined lines in one pass over the lines.

    Both come out of a single write partitioned by destination.  Returns
    ``(passengers, quarantine)`` read back from storage, with the columns of
    :func:`parse_lines` and :func:`quarantined_lines`; header lines are in neither.
    """
    spark = lines.sparkSession
    ok = F.col("status") == "ok"
    tagged = _typed(tag_lines(lines).where(F.col("status") != "header"), "line", "status")
    rows = tagged.select(
        *[c for c in tagged.columns if c not in ("line", "status")],
        F.when(~ok, F.col("line")).alias("line"),
        F.when(~ok, F.col("status")).alias("reason"),
        F.when(ok, F.lit("passengers")).otherwise(F.lit("quarantine")).alias("table"),
    )
    rows.write.mode("overwrite").partitionBy("table").parquet(out_dir)
    stored = spark.read.schema(rows.schema).parquet(out_dir)
    passengers = stored.where(F.col("table") == "passengers").drop("line", "reason", "table")
    return passengers, stored.where(F.col("table") == "quarantine").select("line_id", "line", "reason")


def load_typed(lines: DataFrame, path: str) -> DataFrame:
    """Load every passenger line into a table of typed fields, with what the types could not hold.

    A field that its declared type cannot hold is null and listed in ``lost``
    with its name and text; a line too short to reach a declared field lists
    it with a null text.  Empty fields are null and not lost, text fields never
    are, and header lines are left out.
    """
    f = F.col("f")
    split = lines.select("line_id", F.explode(F.array(split_fields("line"))).alias("f"))
    columns, lost = [], []
    for i, (name, kind) in enumerate(PASSENGER_FIELDS.items()):
        text = F.get(f, i)
        if kind == "string":
            columns.append(text.alias(name))
            continue
        holds = is_integer_text(text) if kind == "bigint" else is_number_text(text)
        columns.append(F.when(holds, text.try_cast(kind)).alias(name))
        failed = text.isNull() | ((text != "") & ~holds)
        lost.append(F.when(failed, F.struct(F.lit(name).alias("field"), text.alias("value"))))
    rows = split.where(F.get(f, 0) != HEADER_FIRST_FIELD).select(
        "line_id", *columns, F.array_compact(F.array(*lost)).alias("lost")
    )
    table_replace(rows, path)
    return lines.sparkSession.read.schema(rows.schema).parquet(path)


def load_rejects(loaded: DataFrame) -> DataFrame:
    """One row per line and field whose value a typed load lost, with the field's text."""
    return loaded.select("line_id", F.explode("lost").alias("lost")).select("line_id", "lost.field", "lost.value")


def features_from(parsed: DataFrame) -> DataFrame:
    """Label and the three features: class, sex code (0 only for exactly ``male``) and age (0 when missing)."""
    return parsed.select(
        "line_id",
        "passenger_id",
        "label",
        F.col("pclass").cast("double").alias("pclass"),
        binary_encode("sex", "male").alias("sex_code"),
        fill_missing("age", 0.0).alias("age"),
    )


def to_vectors(features: DataFrame, output: str = "features") -> DataFrame:
    """Label plus the three features assembled into one MLlib vector column."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=FEATURES, outputCol=output).transform(features).select(
        "line_id", "passenger_id", "label", output
    )
