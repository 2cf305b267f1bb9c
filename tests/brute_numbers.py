"""The number-reading rule written directly in Python, to check the Spark expression against."""

from __future__ import annotations

import math
import re

WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())


def py_num(v):
    if v is None:
        return None
    t = v.strip(WS)
    if re.fullmatch(r"-?[0-9]{1,3}(\.[0-9]{3})+(,[0-9]+)?", t):
        s = t.replace(".", "").replace(",", ".")
    elif re.fullmatch(r"-?[0-9]+,[0-9]+", t):
        s = t.replace(",", ".")
    elif re.fullmatch(r"[+-]?(([0-9](_?[0-9])*)?\.[0-9](_?[0-9])*|[0-9](_?[0-9])*\.?)([eE][+-]?[0-9](_?[0-9])*)?", t):
        s = t.replace("_", "")
    else:
        return None
    x = float(s)
    return x if math.isfinite(x) else None


def py_reject(v):
    return v is not None and v != "" and py_num(v) is None
