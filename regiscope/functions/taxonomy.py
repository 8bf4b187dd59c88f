"""Primary specialty expressions over the 15 (taxonomy code, primary switch) slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiscope.schemas import TAXONOMY_CODE_COLS, TAXONOMY_SWITCH_COLS

PRIMARY_SWITCH = "Y"
FALLBACK_SLOTS = 3


def primary_taxonomy_code(codes: list[str] = TAXONOMY_CODE_COLS,
                          switches: list[str] = TAXONOMY_SWITCH_COLS,
                          fallback_slots: int = FALLBACK_SLOTS) -> Column:
    """Code of the lowest slot whose switch is exactly 'Y'.

    A 'Y' on a NULL code gives NULL and ends the search, so the expression is one CASE
    over the slots rather than a coalesce.  With no 'Y' anywhere, the first non-NULL code
    among the first `fallback_slots` slots.  Codes are not trimmed.
    """
    expr = None
    for code, switch in zip(codes, switches):
        cond = F.col(switch) == PRIMARY_SWITCH
        expr = F.when(cond, F.col(code)) if expr is None else expr.when(cond, F.col(code))
    return expr.otherwise(F.coalesce(*[F.col(c) for c in codes[:fallback_slots]]))


def first_primary_slot(switches: list[str] = TAXONOMY_SWITCH_COLS) -> Column:
    """Slot number (1-based) of the lowest exact 'Y' switch, NULL without one."""
    expr = None
    for i, switch in enumerate(switches, start=1):
        cond = F.col(switch) == PRIMARY_SWITCH
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def primary_switch_count(switches: list[str] = TAXONOMY_SWITCH_COLS) -> Column:
    """Number of slots whose switch is exactly 'Y'."""
    return sum(F.coalesce((F.col(s) == PRIMARY_SWITCH).cast("int"), F.lit(0)) for s in switches)


def code_at_slot(slot: Column, codes: list[str] = TAXONOMY_CODE_COLS) -> Column:
    """The code held in a given slot number."""
    expr = None
    for i, code in enumerate(codes, start=1):
        expr = F.when(slot == i, F.col(code)) if expr is None else expr.when(slot == i, F.col(code))
    return expr
