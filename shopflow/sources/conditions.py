"""Job conditions: date and age bounds plus a page flow, read from loose JSON.

A condition row holds a JSON object whose keys may be unquoted and whose
numbers may be quoted, such as ``{startDate:"2024-05-03", startAge: "20"}``.
Only the date bounds, the age bounds and the page flow shape results; the
other keys are read and reported but filter nothing.
"""

from __future__ import annotations

import json
import re
import warnings
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.columns import id_list

# Keys of a condition object, in the order they are documented.
CONDITION_KEYS = [
    "startDate",
    "endDate",
    "startAge",
    "endAge",
    "professionals",
    "city",
    "gender",
    "keywords",
    "categoryIds",
    "targetPageFlow",
]
# Keys that are read but never used to filter.
UNUSED_KEYS = ["professionals", "city", "gender", "keywords", "categoryIds"]

DEFAULT_CONDITION_NAME = "condition.params.json"

_PARAMS_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in CONDITION_KEYS])


class ConditionError(ValueError):
    """A condition's text cannot be read as an object, or a bound is not a number."""


def _text(v) -> str | None:
    if v is None:
        return None
    s = str(v).strip()
    return s if s else None


def _age(v, name: str, key: str) -> int | None:
    s = _text(v)
    if s is None:
        return None
    try:
        n = int(float(s))
    except ValueError as exc:
        raise ConditionError(f"condition {name!r}: {key} is not a number: {v!r}") from exc
    return n if n > 0 else None


@dataclass(frozen=True)
class Condition:
    """Bounds of one job run. ``None`` means the bound is not applied."""

    name: str = DEFAULT_CONDITION_NAME
    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    target_page_flow: tuple[int, ...] = ()
    unused: dict = field(default_factory=dict)

    @classmethod
    def from_params(cls, params: dict, name: str = DEFAULT_CONDITION_NAME) -> "Condition":
        flow_text = _text(params.get("targetPageFlow"))
        flow: tuple[int, ...] = ()
        if flow_text:
            try:
                flow = tuple(int(t) for t in flow_text.split(",") if t.strip())
            except ValueError as exc:
                raise ConditionError(f"condition {name!r}: bad targetPageFlow {flow_text!r}") from exc
        unused = {k: params.get(k) for k in UNUSED_KEYS if _text(params.get(k))}
        return cls(
            name=name,
            start_date=_text(params.get("startDate")),
            end_date=_text(params.get("endDate")),
            start_age=_age(params.get("startAge"), name, "startAge"),
            end_age=_age(params.get("endAge"), name, "endAge"),
            target_page_flow=flow,
            unused=unused,
        )

    @classmethod
    def from_json(cls, text: str, name: str = DEFAULT_CONDITION_NAME) -> "Condition":
        """Read standard or loose JSON (unquoted keys) on the driver."""
        quoted = re.sub(r'([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:', r'\1"\2":', text)
        try:
            params = json.loads(quoted)
        except json.JSONDecodeError as exc:
            raise ConditionError(f"condition {name!r} is not a JSON object") from exc
        if not isinstance(params, dict):
            raise ConditionError(f"condition {name!r} is not a JSON object")
        return cls.from_params(params, name)

    def warn_unused(self) -> None:
        """Warn about keys that are set but never filter anything."""
        if self.unused:
            keys = ", ".join(sorted(self.unused))
            warnings.warn(f"condition {self.name!r}: keys {keys} are set but filter nothing", stacklevel=2)

    @property
    def flow_pages(self) -> list[int]:
        return sorted(set(self.target_page_flow))

    @property
    def flow_steps(self) -> list[tuple[int, int]]:
        """Consecutive pairs of the flow, each once, in order of first appearance."""
        seen: list[tuple[int, int]] = []
        for a, b in zip(self.target_page_flow, self.target_page_flow[1:]):
            if (a, b) not in seen:
                seen.append((a, b))
        return seen

    # Column predicates -------------------------------------------------
    def date_predicate(self, date_col: str | Column = "date") -> Column:
        return date_range_predicate(self.start_date, self.end_date, date_col)

    def age_predicate(self, age_col: str | Column = "age") -> Column:
        return age_range_predicate(self.start_age, self.end_age, age_col)


def date_range_predicate(start: str | None, end: str | None, date_col: str | Column = "date") -> Column:
    """Inclusive text bounds on a ``yyyy-MM-dd`` column; a null or empty bound is skipped."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    pred = F.lit(True)
    if start:
        pred = pred & (c >= F.lit(start))
    if end:
        pred = pred & (c <= F.lit(end))
    return pred


def age_range_predicate(start: int | None, end: int | None, age_col: str | Column = "age") -> Column:
    """Inclusive age bounds; a bound of 0 or less is skipped. A null age fails any applied bound."""
    c = F.col(age_col) if isinstance(age_col, str) else age_col
    pred = F.lit(True)
    if start is not None and start > 0:
        pred = pred & (c >= F.lit(start))
    if end is not None and end > 0:
        pred = pred & (c <= F.lit(end))
    return pred


def parse_condition_table(conditions: DataFrame) -> DataFrame:
    """``(cond_name, params_json)`` -> ``(cond_name, params)`` with every key read as text.

    Spark's JSON reader accepts unquoted keys and takes quoted or bare numbers
    alike as text; text that is not an object gives a null ``params``.
    """
    parsed = F.from_json(
        F.col("params_json"),
        T.StructType([*_PARAMS_SCHEMA.fields, T.StructField("_broken", T.StringType())]),
        {"allowUnquotedFieldNames": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"},
    )
    readable = F.trim(F.col("params_json")).startswith("{") & F.col("_parsed._broken").isNull()
    params = F.struct(*[F.col(f"_parsed.{f}").alias(f) for f in _PARAMS_SCHEMA.fieldNames()])
    return conditions.withColumn("_parsed", parsed).select("cond_name", F.when(readable, params).alias("params"))


def condition_table(conditions: DataFrame) -> DataFrame:
    """Every condition as a row: ``cond_name, start_date, end_date, start_age, end_age`` and the lists of its other keys.

    A bound or list that isn't set is null. A condition that cannot be read, or whose age is not a number, fails
    the job with its name when the job runs.
    """

    def fail(problem: str) -> Column:
        return F.raise_error(F.concat(F.lit("condition '"), F.col("cond_name"), F.lit(f"' {problem}")))

    def text(key: str) -> Column:
        return F.nullif(F.trim(F.col(f"params.{key}")), F.lit(""))

    def age(key: str) -> Column:
        years = F.coalesce(text(key).try_cast("double"), fail(f"has no number as {key}").cast("double")).cast("int")
        return F.when(text(key).isNotNull() & (years > 0), years)

    def words(key: str) -> Column:
        return F.transform(F.split(F.lower(text(key)), ","), lambda w: F.trim(w))

    read = parse_condition_table(conditions).withColumn(
        "params", F.when(F.col("params").isNull(), fail("is not a JSON object").cast(_PARAMS_SCHEMA)).otherwise(F.col("params"))
    )
    return read.select(
        "cond_name",
        text("startDate").alias("start_date"),
        text("endDate").alias("end_date"),
        age("startAge").alias("start_age"),
        age("endAge").alias("end_age"),
        words("professionals").alias("professionals"),
        words("gender").alias("genders"),
        words("city").alias("cities"),
        words("keywords").alias("keywords"),
        id_list(text("categoryIds")).alias("categories"),
    )


def load_conditions(conditions: DataFrame) -> list[Condition]:
    """Read every condition row into a :class:`Condition`, ordered by name.

    For jobs whose plan depends on each condition; :func:`condition_table` keeps
    them a table. A row whose text is not an object fails with its name.
    """
    rows = parse_condition_table(conditions).collect()
    out = []
    for r in sorted(rows, key=lambda r: r["cond_name"]):
        if r["params"] is None:
            raise ConditionError(f"condition {r['cond_name']!r} is not a JSON object")
        out.append(Condition.from_params(r["params"].asDict(), name=r["cond_name"]))
    return out


def load_condition(conditions: DataFrame, name: str = DEFAULT_CONDITION_NAME) -> Condition:
    """The one named condition; fails when it is absent."""
    one = conditions.where(F.col("cond_name") == F.lit(name))
    found = load_conditions(one)
    if not found:
        raise ConditionError(f"no condition named {name!r}")
    return found[0]
