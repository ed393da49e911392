"""File-name globs (`predictions_updated_*.parquet`) as column predicates."""

import re

from pyspark.sql import Column

CURRENT_PREDICTIONS = "predictions_updated_*.parquet"
ORIGINAL_PREDICTIONS = "predictions_[0-9]*.parquet"
ALL_PREDICTIONS = "predictions_*.parquet"


def glob_to_regex(glob: str) -> str:
    """Translate a shell glob (`*`, `?`, `[...]`) into an anchored regex."""
    out, i = ["^"], 0
    while i < len(glob):
        c = glob[i]
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 2)
            if j == -1:
                out.append(re.escape(c))
            else:
                body = glob[i + 1:j]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(c))
        i += 1
    out.append(r"\z")
    return "".join(out)


def literal_prefix(glob: str) -> str:
    """The text before the first wildcard of a glob."""
    m = re.match(r"[^*?\[]*", glob)
    return m.group(0) if m else ""


def matches_glob(name: Column, glob: str) -> Column:
    """True when the file name in `name` matches the glob.

    The literal prefix is also checked with `startswith`, which Spark pushes to
    the Parquet reader, so row groups of other file versions can be skipped.
    """
    cond = name.rlike(glob_to_regex(glob))
    prefix = literal_prefix(glob)
    return name.startswith(prefix) & cond if prefix else cond
