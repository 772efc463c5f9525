import math
import re
from collections import Counter
from pathlib import Path

import pytest

from tunedeck.llm.license_scan import NOTICES, license_of_files, own_licenses

FILES = {
    "a/LICENSE": "Some preface here.\nReleased under the MIT License.\nAnd more words that follow it",
    "a/x.py": "print(1)",
    "a/b/y.py": "# Licensed under the Apache License, Version 2.0 (the thing)\ncode " + "word " * 20_000,
    "a/b/c/z.py": "the of in under license version",
    "a/b/c/COPYING.txt": "This work is licensed under the GNU General Public License, version 3",
    "a/b/c/d/e/deep.py": None,
    "ab/near.py": "",
    "top.py": "nothing",
    "a/b/LICENSED_USERS": "Released under the MIT License",
}


def test_nearest_licence_file_counts(spark):
    rows = [(p, t, "clash", 1.0) for p, t in FILES.items()] + [(None, "Released under the MIT License", "", 1.0), ("a/x.py", "print(1)", "", 2.0)]
    files = spark.createDataFrame(rows, "path string, text string, license string, cosine double")
    notices = spark.createDataFrame(NOTICES, "license string, text string")
    rows = license_of_files(files, notices).collect()
    got = {r.path: (r.license, r.declared_in) for r in rows}
    assert len(rows) == len(FILES) + 1
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/x.py": ("MIT", "a/LICENSE"),
        "a/b/y.py": ("Apache-2.0", "a/b/y.py"),
        "a/b/c/z.py": ("GPL-3.0", "a/b/c/COPYING.txt"),
        "a/b/c/COPYING.txt": ("GPL-3.0", "a/b/c/COPYING.txt"),
        "a/b/c/d/e/deep.py": ("GPL-3.0", "a/b/c/COPYING.txt"),
        "ab/near.py": (None, None),
        "top.py": (None, None),
        "a/b/LICENSED_USERS": ("MIT", "a/b/LICENSED_USERS"),
    }
    assert license_of_files(files.limit(0), notices).count() == 0
    assert license_of_files(files, notices.limit(0)).where("license is not null").count() == 0


def _terms(text):
    return re.findall(r"[^\W_]+(?:\.\d[^\W_]*)*", text.lower())


def test_equals_a_plain_cosine(spark):
    templates = [*NOTICES, ("X", "one two two three license"), ("Y", "two four license")]
    lines = ["license one two", "two two two license five", "Released under the MIT License by me", "license", "Licensed under CC BY 4.0", "license 9"]
    held = Counter(w for _, t in templates for w in set(_terms(t)))

    def vector(text):
        return {w: (1 + math.log(n)) * (math.log((1 + len(templates)) / (1 + held[w])) + 1) for w, n in Counter(_terms(text)).items()}

    def cosine(a, b):
        length = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
        return round(sum(x * b.get(w, 0) for w, x in a.items()) / length, 9)

    files = spark.createDataFrame([(f"{i}.txt", line) for i, line in enumerate(lines)], "path string, text string")
    got = {r.path: (r.license, pytest.approx(r.cosine, abs=2e-9)) for r in own_licenses(files, spark.createDataFrame(templates, "license string, text string"), 0.3).collect()}
    for i, line in enumerate(lines):
        best, name = min((-cosine(vector(line), vector(t)), name) for name, t in templates)
        assert got.get(f"{i}.txt") == ((name, -best) if -best >= 0.3 else None), line


def test_full_texts_are_told_apart(spark):
    """Whole licences with another head, reflowed, and an unknown licence that ends the inheritance."""
    folder = Path("/usr/share/common-licenses")
    texts = {n: (folder / n).read_text() for n in ("GPL-2", "GPL-3", "LGPL-2.1", "LGPL-3", "CC0-1.0", "Apache-2.0", "MPL-2.0") if (folder / n).exists()}
    if not texts:
        pytest.skip("no licence texts on this machine")
    rows = [(f"{n}/LICENSE", "My Project, copyright Kai Lund\n\n" + " ".join(t.split())) for n, t in texts.items()]
    rows += [(f"{n}/src/main.c", "int main() {}") for n in texts] + [(f"{n}/own/COPYING", "Ask Kai Lund before use.") for n in texts] + [(f"{n}/own/a.c", "") for n in texts]
    templates = spark.createDataFrame([*NOTICES, *texts.items()], "license string, text string")
    got = {r.path: r for r in license_of_files(spark.createDataFrame(rows, "path string, text string"), templates).collect()}
    for n in texts:
        assert got[f"{n}/LICENSE"].license == got[f"{n}/src/main.c"].license == n
        assert (got[f"{n}/own/a.c"].license, got[f"{n}/own/a.c"].declared_in) == (None, f"{n}/own/COPYING")
