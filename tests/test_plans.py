"""Physical plan checks: the flagship ranking stays on the JVM, broadcasts the
dictionary, prunes the scan and ends in a single top-k operator."""

import contextlib
import io
import re

from feedscope.plans import entities as E


def _formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_flagship_plan(spark, sf001):
    plan = _formatted_plan(E.top_entities(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    # The posts scans read only the columns matching needs, never the author or times.
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    posts_schemas = [s for s in schemas if "post_id" in s]
    assert posts_schemas and all("author" not in s and "created_at" not in s for s in posts_schemas)


def test_version_resolution_shuffles_no_text(spark, sf001):
    plan = _formatted_plan(E.entity_counts_all(spark, sf001))
    exchanges = re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]\nArguments: ([^\n]*)", plan)
    # Shuffles (version resolution, counting) are by key and never carry text.
    assert "RoundRobinPartitioning" not in plan
    keyed = [cols for cols, args in exchanges if "hashpartitioning" in args]
    assert keyed
    assert all("title" not in c and "selftext" not in c for c in keyed)
