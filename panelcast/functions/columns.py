"""Column expressions: series and submission ids, store-type ordinal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.spec import STORE_TYPE_ORDINAL


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_id(store: Column | str, dept: Column | str) -> Column:
    """``Store_Dept`` in plain decimals, e.g. ``1207_92``."""
    return F.concat_ws("_", _c(store).cast("string"), _c(dept).cast("string"))


def submission_id(store: Column | str, dept: Column | str, date: Column | str) -> Column:
    """``Store_Dept_yyyy-MM-dd``."""
    return F.concat_ws("_", _c(store).cast("string"), _c(dept).cast("string"),
                       F.date_format(_c(date), "yyyy-MM-dd"))


def split_submission_id(id_col: Column | str) -> tuple[Column, Column, Column]:
    """(Store, Dept, Date) parsed from ``Store_Dept_yyyy-MM-dd``; a bad part gives null."""
    parts = F.split(_c(id_col), "_", 3)
    store = F.try_element_at(parts, F.lit(1))
    dept = F.try_element_at(parts, F.lit(2))
    date = F.try_element_at(parts, F.lit(3))
    int_text = "^[0-9]+$"
    return (
        F.when(store.rlike(int_text), store.try_cast("bigint")),
        F.when(dept.rlike(int_text), dept.try_cast("int")),
        F.when(date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date, "yyyy-MM-dd")),
    )


def split_series_id(id_col: Column | str) -> tuple[Column, Column]:
    """(Store, Dept) from ``Store_Dept``."""
    parts = F.split(_c(id_col), "_", 2)
    return (F.try_element_at(parts, F.lit(1)).try_cast("bigint"),
            F.try_element_at(parts, F.lit(2)).try_cast("int"))


def store_type_ordinal(type_col: Column | str) -> Column:
    """A, B, C to 0, 1, 2 exactly (case and spaces matter); anything else, null included, -1."""
    mapping = F.create_map(*[x for k, v in STORE_TYPE_ORDINAL.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, _c(type_col)), F.lit(-1)).cast("int")


def _parsed(text: Column, value: Column, kind: str) -> Column:
    message = F.concat(F.lit(f"unreadable {kind}: "), F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("nothing")))
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


def parse_date(text: Column | str) -> Column:
    """A date from yyyy-MM-dd; anything else, missing text and days that no calendar has included, stops the query."""
    text = _c(text)
    return _parsed(text, F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date")), "date")


def parse_timestamp(text: Column | str) -> Column:
    """A timestamp without time zone, microseconds kept; unreadable or missing text stops the query."""
    return _parsed(_c(text), _c(text).try_cast("timestamp_ntz"), "timestamp")


def parse_number(text: Column | str, kind: str, missing: str = "NA") -> Column:
    """A number, null where the text is ``missing``; other text that is no number stops the query."""
    text = _c(text)
    return F.when(text == missing, F.lit(None).cast(kind)).otherwise(_parsed(text, text.try_cast(kind), "number"))


def parse_flag(text: Column | str) -> Column:
    """true or false; anything else stops the query."""
    text = _c(text)
    return _parsed(text, F.when(text == "true", True).when(text == "false", False), "flag")
