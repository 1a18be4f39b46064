"""Column-name normalisation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def snake_name(name: str) -> str:
    """``hourly_AM peak`` -> ``hourly_am_peak``; ``popltn_`` -> ``popltn``."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"[^0-9a-zA-Z]+", "_", s).strip("_").lower()
    return s or "x"


def clean_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique snake_case."""
    return df.toDF(*unique_names(df.columns))


def unique_names(names: list[str]) -> list[str]:
    """Snake-case names; one that is taken gets the first free number, and no number takes a name that is spelt so."""
    plain = [snake_name(n) for n in names]
    out: list[str] = []
    for name in plain:
        number = 2
        new = name
        while new in out or (new != name and new in plain):
            new, number = f"{name}_{number}", number + 1
        out.append(new)
    return out
