"""Values that nobody can compute without a secret of the caller."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _own_secret() -> str:
    return secrets.token_hex(32)


def resolve_secret(secret: str | None) -> str:
    """The caller's ``secret``, else that in the environment variable TABLESMITH_SECRET, else a random one that lives as long as this process."""
    return secret or os.environ.get("TABLESMITH_SECRET") or _own_secret()


def keyed_digest(secret: str, *parts: Column | str) -> Column:
    """A hexadecimal SHA-256 digest of ``parts`` under ``secret``, hashed twice with it as HMAC does.

    The secret takes part as a digest of its own and so stands in no plan or log as given.
    """
    import hashlib

    inner, outer = (hashlib.sha256(f"{side}|{secret}".encode()).hexdigest() for side in ("inner", "outer"))
    text = F.concat_ws("\x1f", F.lit(inner), *[F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("\x00")) for p in parts])
    return F.sha2(F.concat(F.lit(outer), F.sha2(text.cast("binary"), 256)).cast("binary"), 256)
