"""Column roles of a feature panel: which columns are keys, target and features.

Everything here works on ``df.columns`` while a plan is built; no job runs. A target named
``excess_return_t+N`` that the panel does not carry is computed as the N-row forward excess
return.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators.features import forward_target
from ..operators.windows import forward_compound_excess
from .schemas import ASSET_KEY

KEY_COLUMNS = ["universe", "trade_date", "portfolio"]
# Columns never used as features besides keys and targets: the realised return, the delivery
# source, the fold tag and stored scores.
NON_FEATURES = {"ret", "source", "fold", "t", "x", "y"}
# Target names tried in order when none is given.
TARGET_CANDIDATES = ["actual", "y", "target", "excess_return_t+1", "excess_return_t+21"]
FORWARD_TARGET = re.compile(r"^excess_return_t\+(\d+)$", re.IGNORECASE)


def is_target_name(name: str) -> bool:
    return name.lower() in ("target", "actual") or FORWARD_TARGET.match(name) is not None


def select_features(df: DataFrame, target: str | None = None) -> list[str]:
    """All columns except keys, the realised return, source, fold, stored scores, any target
    column and ``target`` itself; ``ValueError`` when none remain."""
    out = [c for c in df.columns
           if c not in KEY_COLUMNS and c.lower() not in NON_FEATURES and not c.startswith("pred_")
           and not is_target_name(c) and c != target]
    if not out:
        raise ValueError("the panel has no feature column left after removing keys and targets")
    return out


@dataclass(frozen=True)
class Roles:
    keys: list[str]
    target: str
    features: list[str]


def infer_roles(df: DataFrame, target: str | None = None) -> Roles:
    """Keys, target (``target`` or the first candidate present) and features of a panel."""
    missing = [k for k in KEY_COLUMNS if k not in df.columns]
    if missing:
        raise KeyError(f"panel is missing key column(s): {', '.join(missing)}")
    if target is None:
        lower = {c.lower(): c for c in df.columns}
        found = [lower[c] for c in TARGET_CANDIDATES if c in lower]
        if not found:
            raise KeyError("no target column found; name one of " + ", ".join(TARGET_CANDIDATES))
        target = found[0]
    return Roles(list(KEY_COLUMNS), target, select_features(df, target))


def resolve_target(panel: DataFrame, name: str, clean: DataFrame | None = None,
                   factors: DataFrame | None = None) -> DataFrame:
    """The panel with column ``name``: kept when stored, else computed when the name asks for an N-row forward
    excess return, from the clean returns and factors or else the panel's own ``ret`` and ``rf``; ``KeyError`` if
    neither is there."""
    if name in panel.columns:
        return panel
    m = FORWARD_TARGET.match(name)
    if m is None:
        raise KeyError(f"target {name!r} is neither a column nor excess_return_t+N")
    horizon = int(m.group(1))
    if clean is None or factors is None:
        if not {"ret", "rf"} <= set(panel.columns):
            raise KeyError(f"target {name!r} must be computed: pass the clean returns and factors")
        return forward_compound_excess(panel, ASSET_KEY, "trade_date", "ret", "rf", horizon, name)
    tgt = forward_target(clean, factors, horizon, out_col=name)
    return panel.join(tgt, KEY_COLUMNS, "left")
