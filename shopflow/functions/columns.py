"""Column expressions over the action log.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token of an id list is kept when, trimmed of blanks, it is a decimal integer.
INTEGER_TOKEN = r"^[+-]?[0-9]+$"

CLICK, ORDER, PAY, OTHER = "click", "order", "pay", "other"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_list(c: str | Column) -> Column:
    """``'3, 5,,n/a,3'`` -> ``[3, 5, 3]``: split on commas, trim, drop empty and non-integer tokens.

    Order and repeats are kept. A null list stays null; a list with no valid
    token becomes an empty array. Tokens too large for a long are dropped.
    """
    tokens = F.transform(F.split(_col(c), ","), lambda t: F.trim(t))
    valid = F.filter(tokens, lambda t: t.rlike(INTEGER_TOKEN))
    as_long = F.transform(valid, lambda t: t.try_cast("long"))
    return F.filter(as_long, lambda x: x.isNotNull())


def action_kind(
    click_category: str | Column = "click_category_id",
    order_categories: str | Column = "order_category_ids",
    pay_categories: str | Column = "pay_category_ids",
) -> Column:
    """One kind per action: click, else order, else pay, else other.

    A click is any row whose click category is not -1; an order any row with a
    non-null order list (even an empty or malformed one); a pay row any row
    with a non-null pay list.
    """
    return (
        F.when(_col(click_category) != F.lit(-1), F.lit(CLICK))
        .when(_col(order_categories).isNotNull(), F.lit(ORDER))
        .when(_col(pay_categories).isNotNull(), F.lit(PAY))
        .otherwise(F.lit(OTHER))
    )


def mentioned_categories(kind: str | Column = "kind") -> Column:
    """Categories an action counts towards, repeats kept (``7,7`` mentions 7 twice).

    A click mentions its click category; an order each token of its order list;
    a pay row each token of its pay list; other rows nothing.
    """
    k = _col(kind)
    return (
        F.when(k == CLICK, F.array(F.col("click_category_id")))
        .when(k == ORDER, id_list("order_category_ids"))
        .when(k == PAY, id_list("pay_category_ids"))
        .otherwise(F.array().cast("array<bigint>"))
    )


def touched_categories(kind: str | Column = "kind") -> Column:
    """Distinct categories an action touches, by its one kind."""
    return F.array_distinct(F.coalesce(mentioned_categories(kind), F.array().cast("array<bigint>")))


def percent_text(numerator: str | Column, denominator: str | Column) -> Column:
    """``n / d`` as percent text with two decimals, rounded half to even on the exact ratio.

    1/32 gives ``3.12%``, 1/8 ``12.50%``, 2/3 ``66.67%``. The rounding is done
    in exact decimal integer arithmetic, so no binary floating point error can
    move a value across a rounding boundary. A zero or null denominator gives null.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    scaled = n * F.lit(10000).cast("decimal(38,0)")
    rem = F.pmod(scaled, d)
    quot = ((scaled - rem) / d).cast("long")
    twice_rem = rem * F.lit(2)
    bump = (
        F.when(twice_rem > d, F.lit(1))
        .when((twice_rem == d) & (F.pmod(quot, F.lit(2)) == 1), F.lit(1))
        .otherwise(F.lit(0))
    )
    hundredths = quot + bump
    text = F.concat(
        F.floor(hundredths / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0"),
        F.lit("%"),
    )
    return F.when(d > 0, text)
