"""Data-quality reports over raw lines and typed trips.

They answer "what did cleaning drop, and why?": per-rule counts, bad numeric
fields, repeated lines, unknown payment codes, per-file landing checks and
unreadable pickup stamps. Each is one scan with partial aggregation; none of
them collects rows to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import field_count, parse_number, pickup_hour
from farelens.operators.cleaning import RULES, split_fields, trip_columns
from farelens.schema import N_TRIP_FIELDS, NUMERIC_FIELDS, TRIP_FIELDS


def unpivot(wide: DataFrame, names, label: str, value_cols) -> DataFrame:
    """One row per name from a one-row frame with columns `<name>__<value>`.

    A single inline(array(struct, ...)) over the one aggregate row: the
    aggregate (and its scan) runs once, whatever the number of names.
    """
    items = [
        F.struct(F.lit(name).alias(label), *[F.col(f"{name}__{v}").alias(v) for v in value_cols])
        for name in names
    ]
    return wide.select(F.inline(F.array(*items)))


def cleaning_rule_counts(lines: DataFrame) -> DataFrame:
    """Kept and dropped line counts for the rules well_formed, paid, moving and
    parsed; four rows, zero counts on empty input.

    One scan: the typed columns are computed for every line, the rules become
    flags (a rule only keeps well-formed lines) and one aggregate counts them.
    """
    wf = F.col("_n_fields") == N_TRIP_FIELDS
    typed = lines.select(field_count("value").alias("_n_fields"), split_fields().alias("_f")).select(
        "_n_fields", *trip_columns(F.col("_f"))
    )
    rules = {"well_formed": wf}
    rules.update({name: wf & rule() for name, rule in RULES.items()})
    counts = typed.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{name}__kept") for name, cond in rules.items()],
    )
    for name in rules:
        counts = counts.withColumn(f"{name}__dropped", F.col("_n") - F.col(f"{name}__kept"))
    return unpivot(counts, list(rules), "rule", ["kept", "dropped"])


def numeric_field_defects(lines: DataFrame) -> DataFrame:
    """Per numeric field of well-formed lines: empty fields and non-numbers.

    A field that is not empty and fails the number rule (white space alone,
    'abc', 'nan', '1e999', '1_000', ...) is not a number. Twelve rows, always.
    """
    fields = split_fields()
    split = lines.where(field_count("value") == N_TRIP_FIELDS).select(fields.alias("_f"))
    aggs = []
    for name in NUMERIC_FIELDS:
        piece = F.get(F.col("_f"), TRIP_FIELDS.index(name))
        number = parse_number(piece).isNotNull()
        aggs.append(F.count_if(piece == F.lit("")).alias(f"{name}__n_empty"))
        aggs.append(F.count_if((piece != F.lit("")) & ~number).alias(f"{name}__n_not_number"))
    wide = split.agg(*aggs)
    return unpivot(wide, NUMERIC_FIELDS, "field", ["n_empty", "n_not_number"])


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Well-formed line texts held by two or more rows: row and file counts.

    The exact text is the key: case, spaces and a trailing carriage return
    matter. The partial aggregate folds repeats inside each task first.
    """
    return (
        lines.where(field_count("value") == N_TRIP_FIELDS)
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_name").alias("n_files"))
        .where(F.col("n_rows") >= 2)
    )


def unknown_payment_codes(lines: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Payment texts of well-formed lines that are not a known code, with counts.

    Lines are counted per text first, so the anti-join sees one row per
    distinct text; the code table is a small dimension.
    """
    texts = (
        lines.where(field_count("value") == N_TRIP_FIELDS)
        .select(F.get(split_fields(), TRIP_FIELDS.index("payment_type")).alias("payment_type"))
        .groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    codes = payment_types.select("payment_type").where(F.col("payment_type").isNotNull())
    return texts.join(codes, "payment_type", "left_anti")


def file_line_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: rows, well-formed rows, largest line number, and how many
    line numbers occur more than once (content that landed twice).

    The repeated-position count aggregates (file, line_no) first, so a file's
    rows are never gathered in one place.
    """
    positions = (
        lines.groupBy("file_name", "line_no")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(field_count("value") == N_TRIP_FIELDS).alias("_wf"),
        )
    )
    return positions.groupBy("file_name").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_wf").alias("n_well_formed"),
        F.max("line_no").alias("max_line_no"),
        F.count_if(F.col("_rows") > 1).alias("n_repeated_positions"),
    )


def pickup_hour_defects(trips: DataFrame) -> DataFrame:
    """Typed trips whose pickup hour cannot be read, with the verbatim stamp."""
    return trips.where(pickup_hour("pickup_datetime").isNull()).select(
        "file_name", "line_no", "pickup_datetime"
    )
