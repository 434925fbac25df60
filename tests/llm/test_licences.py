import random

from levyrecon.llm.licences import full_texts, licensed_files
from levyrecon.llm.queries import document_licences


def test_headers_and_inheritance(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/x/one.py", "print()"),
        (3, "a/x/two.py", "some words first\nLicensed under the Apache License, Version 2.0.\nand much more text after it" + " x" * 90),
        (4, "b/three.py", "a license to drive a car is needed here and there"),
        (5, "a/x/y/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (6, "a/x/y/z/four.py", None),
        (7, None, "Licensed under CC BY-NC 4.0."),
        (None, "a/five.py", ""),
        (8, "top.py", "x"),
        (2, "a/x/one.py", "print()"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, path string, text string, licence string")
    found = {(r.doc_id, r.path): (r.licence, r.origin) for r in licensed_files(df).collect()}
    assert found == {
        (1, "a/LICENSE"): ("MIT", "header"),
        (2, "a/x/one.py"): ("MIT", "directory"),
        (3, "a/x/two.py"): ("Apache-2.0", "header"),
        (4, "b/three.py"): (None, None),
        (5, "a/x/y/COPYING"): ("GPL-3.0", "header"),
        (6, "a/x/y/z/four.py"): ("GPL-3.0", "directory"),
        (7, None): ("CC-BY-NC-4.0", "header"),
        (None, "a/five.py"): ("MIT", "directory"),
        (8, "top.py"): (None, None),
    }
    assert licensed_files(df).count() == len(rows) and licensed_files(df.limit(0)).count() == 0


def test_full_texts_and_their_directories(spark):
    texts = dict(full_texts())
    names = ["LICENSE", "COPYING", "LICENSE.txt", "licence.md", "LICENSE-2.0"]
    rows = []
    for k, (licence, text) in enumerate(texts.items()):
        holder = text.replace("Copyright (c)", "Copyright (c) 2019-2024 Example Works and its many contributors")  # made up for the test
        rows += [(f"{licence}/{names[k % len(names)]}", holder), (f"{licence}/src/one.py", "print()")]
    rows += [
        ("notes/7", "Licensed under the Apache License, Version 2.0"),
        ("notes/8", "nothing of the kind"),
        ("code/license.py", "Released under the MIT License."),
        ("code/two.py", "print()"),
        ("own/LICENSE", "These are our own terms. " * 100 + "They go with the GNU General Public License, version 3."),
        ("own/three.py", "print()"),
    ]
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, path string, text string")
    found = {r.path: (r.licence, r.origin) for r in licensed_files(df).collect()}
    assert {path: given for path, given in found.items() if path.endswith("/src/one.py")} == {f"{k}/src/one.py": (k, "directory") for k in texts}
    assert found["notes/7"] == ("Apache-2.0", "header") and found["code/license.py"] == ("MIT", "header")
    assert [found[path] for path in ("notes/8", "code/two.py", "own/three.py")] == [(None, None)] * 3


def test_inheritance_equals_a_search_upwards(spark):
    """A made-up tree of files, some of whose directories declare a licence."""
    random.seed(8)
    names = {"Licensed under the Apache License, Version 2.0": "Apache-2.0", "Released under the MIT License": "MIT", "Licensed under CC BY 4.0": "CC-BY-4.0"}
    folders = sorted({"/".join(random.choices("abc", k=random.randint(1, 6))) for _ in range(150)})
    declared = {folder: random.choice(list(names)) for folder in random.sample(folders, 30)}
    files = [(f"{folder}/LICENSE", notice) for folder, notice in declared.items()] + [(f"{folder}/x{k}.py", "code") for folder in folders for k in (1, 2)]

    def upwards(path):
        while "/" in path:
            path = path.rpartition("/")[0]
            if path in declared:
                return names[declared[path]]
        return None

    df = spark.createDataFrame([(k, *f) for k, f in enumerate(files)], "doc_id long, path string, text string")
    found = {r.path: r.licence for r in licensed_files(df).collect()}
    assert found == {path: upwards(path) for path, _ in files}
    assert len(set(found.values())) == 4


def test_documents_inherit_from_those_that_open_with_a_licence(spark, scratch):
    # Made-up documents: one is a notice, one a full text, one long text only begins with the word.
    rows = [
        (1, "Short.\nReleased under the MIT License.", "en", "web"),
        (2, "Plain words", "en", "web"),
        (3, "Plain words " * 20 + "\nLicensed under CC BY-NC 4.0.", "en", "web"),
        (4, dict(full_texts())["Apache-2.0"], "de", "web"),
        (5, None, "de", "web"),
        (6, "License to drive. " + "Other words. " * 200 + "Released under the MIT License.", "fr", "web"),
        (-7, "Plain words", "fr", "web"),
        (8, "Plain words", None, "web"),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.licence, r.origin) for r in document_licences(spark, scratch).collect()}
    assert found == {
        1: ("MIT", "header"),
        2: ("MIT", "directory"),
        3: ("CC-BY-NC-4.0", "header"),
        4: ("Apache-2.0", "header"),
        5: ("Apache-2.0", "directory"),
        6: ("MIT", "header"),
        -7: (None, None),
        8: (None, None),
    }
