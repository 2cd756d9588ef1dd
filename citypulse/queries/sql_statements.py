"""DuckDB SQL that states what some queries return, used to test them.

Each ``<query>.sql`` file beside the query modules reads the landed tables as
views named after them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def available() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
