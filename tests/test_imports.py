"""Every library module imports in a fresh process, with no Spark session running."""

import os
import pkgutil
import subprocess
import sys

import tidemark

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(tidemark.__path__, "tidemark.")]
    code = ("import importlib, sys\n"
            f"for n in {names!r}: importlib.import_module(n)\n"
            "assert '__spark_entry__' not in sys.modules and '_checks' not in sys.modules\n"
            "print(len(sys.modules))")
    out = subprocess.run([sys.executable, "-c", code], cwd=ROOT, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr
    assert len(names) > 20
