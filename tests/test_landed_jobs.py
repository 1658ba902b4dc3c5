"""Jobs over landed pages and attempt logs against reference SQL."""

from __future__ import annotations

import pytest

from pagerake.plans import  specs

from .compare import duck


def test_no_credential_value_leaves_the_inventory(spark, medium):
    import json as _json

    secrets = set()
    for (text,) in duck(medium, "SELECT spec_json FROM api_specs"):
        try:
            doc = _json.loads(text)
        except (TypeError, ValueError):
            continue
        for section in ("headers", "params", "data", "cookies", "sslContext"):
            if isinstance(doc.get(section), dict):
                secrets.update(str(v) for v in doc[section].values() if v not in (None, ""))
    rows = [tuple(str(x) for x in r) for r in specs.spec_secret_inventory(spark, medium).collect()]
    assert rows and not any(value in secrets for row in rows for value in row[2:])
