"""Params stored as JSON."""

from __future__ import annotations

import json
from typing import Any

from pyspark.ml.param import Param, Params, TypeConverters


class JsonStateParams(Params):
    """Fitted state kept as one JSON string parameter, so models save with default writers."""

    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(state="{}")

    def set_state(self, value: Any):
        return self._set(state=json.dumps(value))

    def get_state(self) -> Any:
        return json.loads(self.getOrDefault(self.state))
