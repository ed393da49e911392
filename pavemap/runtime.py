"""Make the package importable by Python workers.

Functions that run inside tasks (file writers, format codecs) live in this
package, so executors must be able to import it.  When it is not installed
there, `ensure_on_executors` zips the package once per Spark context and hands it
to the context with `addPyFile`.
"""

import hashlib
import os
import tempfile
import zipfile

_SHIPPED = set()


def _package_zip(target_dir: str) -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    files = sorted(
        os.path.join(d, f) for d, _, fs in os.walk(root) for f in fs if f.endswith(".py"))
    digest = hashlib.sha1()
    for f in files:
        with open(f, "rb") as fh:
            digest.update(f.encode() + fh.read())
    os.makedirs(target_dir, exist_ok=True)
    path = os.path.join(target_dir, f"pavemap-{digest.hexdigest()[:12]}.zip")
    if not os.path.exists(path):
        tmp = path + f".{os.getpid()}.inprogress"
        with zipfile.ZipFile(tmp, "w") as zf:
            for f in files:
                zf.write(f, os.path.join("pavemap", os.path.relpath(f, root)))
        os.replace(tmp, path)
    return path


def ensure_on_executors(spark) -> None:
    """Register the package zip with the context once (no-op if already done)."""
    try:
        sc = spark.sparkContext
    except Exception:
        return
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    # The context copies the file to every executor, so it may lie on the driver's own disk.
    sc.addPyFile(_package_zip(tempfile.mkdtemp(prefix="pavemap-")))
    _SHIPPED.add(key)
