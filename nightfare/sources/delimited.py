"""CSV readers and writers for the price report (output) and prior-year sheets (input)."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightfare.operators.sheets import CELL_FORMATS
from nightfare.session import stage
from nightfare.sources.files import Folder
from nightfare.sources.schemas import PRICED_COLUMNS, SCHEMAS

_REPORT = "price_report"
_EARLIER_REPORTS = "price_report_archive"
_REPORT_CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": ""}

# Spreadsheet-style quoting preserves commas, quotes, whitespace and line breaks inside cells.
_SHEET_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a comma and the next cell. A cell counts as quoted only if it ends at its closing quote.
_CELL_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
_QUOTED_CELL_PATTERN = r'(?s)\A"(.*)"\z'
# Each line in a file starts with these key columns, followed by the cells of the sheet.
_LINE_KEY = ("hotel_id", "line_no")


class PriceReport:
    """The ``price_report`` subfolder of an output folder, containing only the current report.

    Previous reports are archived under sequential numbers in ``price_report_archive``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.path = f"{folder}/{_REPORT}"
        self._spark, self._folder = spark, folder

    def exists(self) -> bool:
        return Folder(self._spark, self._folder).holds(_REPORT)

    def replace(self, prices: DataFrame) -> None:
        """Write a new report, replacing the current one only after the write has completed."""
        staging = f"{_EARLIER_REPORTS}/_draft-{uuid.uuid4().hex}"
        prices.select(*PRICED_COLUMNS).write.csv(
            f"{self._folder}/{staging}", **_REPORT_CSV_OPTIONS
        )
        output = Folder(self._spark, self._folder)
        if self.exists():
            archived = Folder(self._spark, f"{self._folder}/{_EARLIER_REPORTS}").names()
            next_number = max(map(int, filter(str.isdigit, archived)), default=0) + 1
            output.rename(_REPORT, f"{_EARLIER_REPORTS}/{next_number:08d}")
        output.rename(staging, _REPORT)

    def read(self) -> DataFrame:
        """Read the report with its declared schema."""
        return self._spark.read.csv(
            self.path, SCHEMAS["pricing_state"], **_REPORT_CSV_OPTIONS
        )


def write_sheets(lines: DataFrame, folder: str) -> None:
    """Write prior-year sheet lines to a folder that must not exist yet."""
    lines.write.options(**_SHEET_CSV_OPTIONS).csv(folder, quoteAll=True, lineSep="\n")


def read_sheets(
    spark: SparkSession, folder: str, line_end: str | None = None
) -> DataFrame:
    """Read prior-year sheets with every cell as a string, failing on a header mismatch.

    Adds a ``cell_count`` to each line. A malformed line keeps its text in ``raw_line`` and has all
    cells set to null, since its values may have shifted into the wrong columns.

    If ``line_end`` is omitted, it is detected per file and normalized to a newline inside cells.
    """
    schema = StructType([*SCHEMAS["prior_year"], *StructType.fromDDL("misfit string")])
    reader = spark.read.schema(schema).options(
        **_SHEET_CSV_OPTIONS, columnNameOfCorruptRecord="misfit"
    )
    # Spark detects corrupt records only in the columns a query reads, so stage all columns once.
    lines = stage(
        reader.csv(folder, mode="PERMISSIVE", enforceSchema=False, lineSep=line_end)
    )
    return lines.withColumn("raw_line", _strip_line_key(F.col("misfit"))).select(
        *_LINE_KEY,
        *(F.when(F.isnull("misfit"), F.col(name)).alias(name) for name in CELL_FORMATS),
        F.coalesce(
            F.array_size(_split_cells("raw_line")), F.lit(len(CELL_FORMATS))
        ).alias("cell_count"),
        "raw_line",
    )


def write_uploads(lines: DataFrame, folder: str) -> None:
    """Write sheet lines to a new folder, one text line each, simulating a naive CSV export.

    Line breaks become spaces, only cells containing a quote are quoted, and a missing last value is
    omitted. As a result, a decimal comma splits its cell.
    """

    def format_cell(column: str) -> Column:
        text = F.translate(F.coalesce(column, F.lit("")), "\r\n", "  ")
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.contains('"'), quoted).otherwise(text)

    *leading, last = CELL_FORMATS
    last_cell = F.when(F.isnotnull(last) | F.isnull(leading[-1]), format_cell(last))
    keys = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in _LINE_KEY)
    lines.select(
        F.concat_ws(",", *keys, *map(format_cell, leading), last_cell)
    ).write.text(folder)


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw text files into the columns of `read_sheets`, keeping ``raw_line`` for every row.

    Cells never span lines, so an unbalanced quote affects only its own line and large files are
    splittable across tasks. Headers are parsed as ordinary lines. Non-integer keys become null.
    """
    keys = (
        F.get(F.split("value", ",", 3), i).try_cast("bigint")
        for i in range(len(_LINE_KEY))
    )
    is_valid = F.size("cells") == len(CELL_FORMATS)

    def unquote_cell(cell: Column) -> Column:
        inner = F.replace(
            F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        return F.when(cell.rlike(_QUOTED_CELL_PATTERN), inner).otherwise(cell)

    return (
        spark.read.text(folder)
        .select(*keys, _strip_line_key(F.col("value")))
        .toDF(*_LINE_KEY, "raw_line")
        .withColumn("cells", F.transform(_split_cells("raw_line"), unquote_cell))
        .select(
            *_LINE_KEY,
            *(
                F.when(is_valid, F.get("cells", i)).alias(name)
                for i, name in enumerate(CELL_FORMATS)
            ),
            F.size("cells").alias("cell_count"),
            "raw_line",
        )
    )


def _strip_line_key(line: Column) -> Column:
    """Strip the key columns from a line, or return it unchanged if it has too few fields."""
    return F.coalesce(F.get(F.split(line, ",", 3), len(_LINE_KEY)), line)


def _split_cells(column: str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), column), F.lit(_CELL_PATTERN))
