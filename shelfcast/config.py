"""Settings of the inventory scenario.

A saved run stores its settings as a JSON object::

    {"mapping": {"id": ..., "date": ..., "volume": ..., "revenue": ...},
     "cleaning": {"fill_voids": "zeros"},
     "abc_threshold": 80,
     "methods": {"A": "holt", "B": "sma", "C": "naive"},
     "ss_params": {"z_score": 1.65, "lead_time": 1.0}}

The four mapping roles and ``ss_params.lead_time`` are required.  A missing
``z_score`` means 1.65, a missing threshold 80 and missing ``methods`` the
default map.  Only ``fill_voids == "zeros"`` imputes anything; ``mean`` is
accepted but imputes nothing.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any, Mapping

ROLES = ("id", "date", "volume", "revenue")
KNOWN_METHODS = ("holt", "sma", "naive")
DEFAULT_METHODS = {"A": "holt", "B": "sma", "C": "naive"}
DEFAULT_Z = 1.65
DEFAULT_THRESHOLD = 80.0

# Service level to z-score, the fixed table the scenario offers (not the
# exact normal quantiles).
SERVICE_LEVEL_Z = {0.80: 0.84, 0.85: 1.04, 0.90: 1.28, 0.95: 1.65, 0.99: 2.33}


def service_level_z(level: float) -> float:
    """z-score of a service level from the fixed table; other levels raise."""
    for known, z in SERVICE_LEVEL_Z.items():
        if abs(float(level) - known) < 1e-9:
            return z
    raise ValueError(f"unsupported service level {level!r}; use one of {sorted(SERVICE_LEVEL_Z)}")


@dataclass(frozen=True)
class ScenarioConfig:
    """Validated scenario settings; build with :meth:`from_dict` or :meth:`from_json`."""

    mapping: Mapping[str, str]
    lead_time: float
    z_score: float = DEFAULT_Z
    abc_threshold: float = DEFAULT_THRESHOLD
    methods: Mapping[str, str] = field(default_factory=lambda: dict(DEFAULT_METHODS))
    fill_voids: str | None = "zeros"
    extra: Mapping[str, Any] = field(default_factory=dict)

    @staticmethod
    def default(mapping: Mapping[str, str] | None = None) -> "ScenarioConfig":
        """The settings the scenario offers by default, for the given columns."""
        mapping = mapping or {"id": "sku", "date": "sold_at", "volume": "qty", "revenue": "amount"}
        return ScenarioConfig(mapping=dict(mapping), lead_time=1.0)

    @staticmethod
    def from_dict(raw: Mapping[str, Any]) -> "ScenarioConfig":
        if not isinstance(raw, Mapping):
            raise ValueError("config must be a JSON object")
        mapping = raw.get("mapping") or {}
        missing = [r for r in ROLES if r not in mapping]
        if missing:
            raise ValueError(f"config mapping lacks roles: {', '.join(missing)}")
        ss = raw.get("ss_params") or {}
        if "lead_time" not in ss:
            raise ValueError("config ss_params lacks lead_time")
        lead_time = float(ss["lead_time"])
        if lead_time < 0:
            raise ValueError("lead_time must not be negative")
        z = float(ss["z_score"]) if ss.get("z_score") is not None else DEFAULT_Z
        threshold = raw.get("abc_threshold")
        threshold = DEFAULT_THRESHOLD if threshold is None else float(threshold)
        if not 0 <= threshold <= 100:
            raise ValueError("abc_threshold must lie in 0..100")
        methods = raw.get("methods")
        methods = dict(DEFAULT_METHODS) if methods is None else {str(k): str(v) for k, v in methods.items()}
        cleaning = raw.get("cleaning") or {}
        extra = {k: v for k, v in raw.items()
                 if k not in ("mapping", "ss_params", "abc_threshold", "methods", "cleaning")}
        return ScenarioConfig(
            mapping={r: str(mapping[r]) for r in ROLES},
            lead_time=lead_time,
            z_score=z,
            abc_threshold=threshold,
            methods=methods,
            fill_voids=cleaning.get("fill_voids"),
            extra=extra,
        )

    @staticmethod
    def from_json(text: str) -> "ScenarioConfig":
        return ScenarioConfig.from_dict(json.loads(text))

    @property
    def zero_fill(self) -> bool:
        return self.fill_voids == "zeros"

    @property
    def a_limit(self) -> float:
        return self.abc_threshold / 100

    @property
    def b_limit(self) -> float:
        # Computed in double on purpose: 0.8 + 0.15 is 0.9500000000000001.
        return self.abc_threshold / 100 + 0.15

    def to_dict(self) -> dict[str, Any]:
        out: dict[str, Any] = {
            "mapping": dict(self.mapping),
            "methods": dict(self.methods),
            "ss_params": {"z_score": self.z_score, "lead_time": self.lead_time},
            "abc_threshold": self.abc_threshold,
        }
        if self.fill_voids is not None:
            out["cleaning"] = {"fill_voids": self.fill_voids}
        out.update(self.extra)
        return out

    def to_json(self) -> str:
        return json.dumps(self.to_dict(), ensure_ascii=False, sort_keys=True)
