"""Deterministic dimension values derived from a vehicle id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter(k: Column) -> Column:
    """The k-th capital letter, A being 0."""
    return F.char(F.lit(65) + k)


def license_plate(vehicle_id: Column) -> Column:
    """Plate of a vehicle id: L(i mod 26), L((i div 26) mod 26), i zero-padded to
    six digits (its first six characters if longer), L((i div 10) mod 26)."""
    i = vehicle_id.cast("long")
    return F.concat(
        letter(F.pmod(i, F.lit(26))),
        letter(F.pmod(F.floor(i / 26), F.lit(26))),
        F.lpad(i.cast("string"), 6, "0"),
        letter(F.pmod(F.floor(i / 10), F.lit(26))),
    )


def cyclic_pick(values: Sequence[str], vehicle_id: Column) -> Column:
    """values[(i mod len) + 1] with 1-based lists, i.e. the id cycles through the list."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(vehicle_id.cast("long"), F.lit(len(values))) + 1).cast("int"))
