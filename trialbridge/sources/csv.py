"""CSV files at the edges: template files and snapshots exchanged as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.operators.ordering import file_row_index
from trialbridge.session import shared_dir

# Read every cell as text; the empty field is '' and nothing else means null.
# Folders are read with all files below them, whatever the folders are called.
READ_OPTIONS = {
    "header": "false", "multiLine": "true", "escape": '"', "quote": '"', "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE", "recursiveFileLookup": "true",
}


# Cell texts some CSV readers treat as missing; only used when asked for.
COMMON_MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                         "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def file_headers(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """The column names of each file (``source_file``, ``names``), and the largest number of them."""
    shared_dir(spark)
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    first = lines.groupBy("source_file").agg(F.min_by("value", "place").alias("line")).checkpoint()
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    # Commas inside quotes separate no columns.
    size = F.size(F.split(F.regexp_replace("line", '"[^"]*"', ""), ","))
    sizes = first.agg(F.max(size).alias("width"), F.max(quotes % 2).alias("open")).first()
    if sizes["open"]:
        raise ValueError("a column name holds a line break")
    width = sizes["width"] or 1
    cells = F.from_csv(F.regexp_replace("line", "^\ufeff", ""), ", ".join(f"c{i} string" for i in range(width)),
                       {k: v for k, v in READ_OPTIONS.items() if k not in ("header", "multiLine", "recursiveFileLookup")})
    names = F.transform(F.array(*[cells[f"c{i}"] for i in range(width)]), lambda name, i: F.when(
        F.coalesce(name, F.lit("")) != "", name).when(i < size, F.concat(F.lit("_c"), i.cast("string"))))
    return first.select("source_file", F.array_compact(names).alias("names")), width


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of which every non-empty cell is a number, a time or a truth value, cast to that type."""
    def fits(c: str, kind: str) -> F.Column:
        return F.bool_and((F.col(f"`{c}`") == "") | F.col(f"`{c}`").try_cast(kind).isNotNull())

    kinds = ("int", "bigint", "double", "boolean", "timestamp")
    found = df.agg(F.lit(0), *[fits(c, k) & F.bool_or(F.col(f"`{c}`") != "") for c in columns for k in kinds]).first()[1:]
    types = {c: next((k for k, ok in zip(kinds, found[i * len(kinds):], strict=False) if ok), None)
             for i, c in enumerate(columns)}
    return df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(types[c]).alias(c) if types.get(c) else F.col(f"`{c}`")
                       for c in df.columns])


def read_csv_strings(spark: SparkSession, path: str, infer: bool = False,
                     missing_tokens: tuple[str, ...] = ()) -> DataFrame:
    """CSV files with a header, every value as a string and missing cells as ''.

    Each file is read by its own header, and files are united by column name: a
    column that a file lacks reads as '' there. Of a name that a header repeats
    the first column counts. Each row keeps its file (``source_file``) and
    0-based data-row position (``row_idx``). Type inference is opt-in: it turns
    '001' into 1. So is treating texts such as 'NA' or 'null' as missing
    (``missing_tokens``, for example ``COMMON_MISSING_TOKENS``); by default every
    text is kept.
    """
    headers, width = file_headers(spark, path)
    named = headers.select(F.posexplode("names").alias("at", "name"))
    columns = [r["name"] for r in named.groupBy("name").agg(F.min("at").alias("at")).orderBy("at", "name").collect()]
    # Where each united column stands in a file, counted from 1; 0 if it has none.
    places = headers.select("source_file", F.transform(
        F.array(*map(F.lit, columns)).cast("array<string>"), lambda c: F.array_position("names", c).cast("int")).alias("places"))
    raw = file_row_index(spark.read.options(**READ_OPTIONS).schema(", ".join(f"c{i} string" for i in range(width))).csv(path))
    rows = raw.where("row_idx > 0").join(places, "source_file").select(
        "source_file", (F.col("row_idx") - 1).alias("row_idx"), F.array(*[f"c{i}" for i in range(width)]).alias("cells"), "places")

    def cell(i: int) -> F.Column:
        v = F.get("cells", F.col("places")[i] - 1)
        if missing_tokens:
            v = F.when(~v.isin(*missing_tokens), v)
        return F.coalesce(v, F.lit("")).alias(columns[i])

    out = rows.select("source_file", "row_idx", *[cell(i) for i in range(len(columns))])
    return infer_types(out, columns) if infer else out


def template_from_csv(df: DataFrame) -> DataFrame:
    """Template files with CSV headers ('User Name', ...) renamed to landed column
    names ('user_name', ...), matched by name; absent columns read as ''."""
    have = set(df.columns)
    cols = [F.col(f"`{h}`").alias(rules.template_column(h)) if h in have else F.lit("").alias(rules.template_column(h))
            for h in rules.TEMPLATE_HEADERS]
    return df.select("source_file", "row_idx", *cols)
