"""Parse and validate the text cells of manually maintained prior-year sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"

# Accepted cell formats. These are strict because misreading "1,5" or "80%" would change a price.
_DATE_PATTERN = r"\A(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A[0-9]{1,9}(\.[0-9]+)?\z"

CELL_FORMATS = {
    "considered_date": (_DATE_PATTERN, "date"),
    "cf_occ_previous_year": (_DECIMAL_PATTERN, "double"),
    "no_rooms_previous_year": (_INTEGER_PATTERN, "bigint"),
    "adr_previous_year": (_DECIMAL_PATTERN, "double"),
}


def classify_sheet_lines(lines: DataFrame) -> DataFrame:
    """Add each line's validation ``outcome`` and a ``typed`` struct of its successfully parsed cells.

    Lines read from files are checked for the expected ``cell_count`` first.
    """
    cell_count = (
        F.col("cell_count")
        if "cell_count" in lines.columns
        else F.lit(len(CELL_FORMATS))
    )
    trimmed = {cell: F.expr(f"nullif(trim({cell}), '')") for cell in CELL_FORMATS}
    typed_cells = [
        F.when(trimmed[cell].rlike(pattern), trimmed[cell].try_cast(data_type)).alias(
            cell
        )
        for cell, (pattern, data_type) in CELL_FORMATS.items()
    ]
    invalid_cells = [
        F.when(F.isnull(f"typed.{cell}"), trimmed[cell]) for cell in CELL_FORMATS
    ]
    outcome = (
        F.when(cell_count > len(CELL_FORMATS), "too_many_cells")
        .when(cell_count < len(CELL_FORMATS), "too_few_cells")
        .when(trimmed["considered_date"] == "considered_date", "header")
        .when(F.isnull("hotel_id") | F.isnull("line_no"), "bad_key")
        .when(F.coalesce(*trimmed.values()).isNull(), "blank")
        .when(F.isnull("typed.considered_date"), "bad_date")
        .when(F.coalesce(*invalid_cells).isNotNull(), "bad_number")
        .otherwise(ACCEPTED)
    )
    return lines.withColumn("typed", F.struct(*typed_cells)).withColumn(
        "outcome", outcome
    )


def get_accepted_sheet_rows(lines: DataFrame) -> DataFrame:
    """Return the parsed values of lines with a valid date and no invalid numbers."""
    accepted = classify_sheet_lines(lines).filter(f"outcome = '{ACCEPTED}'")
    return accepted.selectExpr("hotel_id", "line_no", "typed.*")


def get_rejected_sheet_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw cells and the rejection reason in ``outcome``."""
    return classify_sheet_lines(lines).filter(f"outcome != '{ACCEPTED}'").drop("typed")
