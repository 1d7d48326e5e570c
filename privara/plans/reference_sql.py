"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

Each job with a fixed answer has a ``sql/<job>.sql`` file written against the
input tables by name. Jobs whose output is random (keys, ciphertext) or
approximate have none; they are checked by round trips and properties.
``${other_job}`` stands for another job's query. Keyed queries contain ``${IPAD}`` and ``${OPAD}``, the padded HMAC key blocks
of the secret in hex, filled in here.
"""

from __future__ import annotations

import re
from importlib import resources

from privara.functions.hashing import hmac_pads


def names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("privara.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str, secret: str | None = None) -> str:
    """The reference SQL of job ``name``, with the secret's HMAC pads filled in when needed."""
    text = (resources.files("privara.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    text = re.sub(r"\$\{([a-z_]+)\}", lambda m: reference_sql(m[1], secret), text)
    if "${IPAD}" in text:
        if not secret:
            raise ValueError(f"reference SQL of {name} needs the secret")
        inner, outer = hmac_pads(secret)
        text = text.replace("${IPAD}", inner.hex()).replace("${OPAD}", outer.hex())
    return text
