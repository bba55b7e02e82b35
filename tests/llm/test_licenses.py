from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm import licenses
from tallyframe.llm.licenses import HEADERS, NOTICES, TEMPLATES, TEXTS, Scanner, align, scan_licenses

TEXT = st.lists(st.sampled_from("abcdefgh"), max_size=14)


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


@given(TEXT, TEXT)
def test_alignments_are_common_subsequences(a, b):
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert len(pairs) <= longest_common(a, b)


@given(st.permutations(range(9)), st.permutations(range(9)))
def test_words_that_occur_once_align_as_well_as_possible(a, b):
    # equal ends are matched first, as any longest common subsequence may
    assert len(align(a, b)) == longest_common(a, b)


def test_every_notice_is_found_as_itself():
    scanner = Scanner(NOTICES)
    for name, notice in NOTICES.items():
        for text in (notice, f"Some words before.\n{notice.upper()}\nAnd after it."):
            (found, coverage, first, n), = scanner.scan(text)
            assert (found, coverage) == (name, 1.0) and n == len(scanner.notices[name])


def test_texts_with_gaps_repeats_and_nothing(spark):
    gpl = NOTICES["GPL-3.0"]
    rows = [(1, "word " * 5000 + gpl.replace("General", "very General") + " end" * 5000), (2, f"{NOTICES['MIT']} {NOTICES['MIT']}"),
            (3, None), (4, ""), (5, "the license of the public work"), (None, NOTICES["MIT"]), (2, NOTICES["MIT"])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = sorted((r.doc_id or 0, r.license, r.first_word) for r in scan_licenses(docs).collect())
    assert got == [(0, "MIT", 0), (1, "GPL-3.0", 5000), (2, "MIT", 0), (2, "MIT", 0), (2, "MIT", 5)]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_headers_and_license_texts_are_found():
    scanner = Scanner(TEMPLATES)
    for name, text in [*HEADERS.items(), *TEXTS.items()]:
        around = f"Copyright 2020 Someone\n\n{text}\n\nimport os and then the rest of the file"
        assert [(found, coverage) for found, coverage, *_ in scanner.scan(around)] == [(name, 1.0)]
    changed = TEXTS["MIT"].replace("the Software", "the very fine Software").replace("AUTHORS", "WRITERS")
    assert [found for found, *_ in scanner.scan(changed)] == ["MIT"]


def test_notices_close_together_are_all_found():
    scanner = Scanner(TEMPLATES)
    names = lambda text: [found for found, *_ in scanner.scan(text)]
    assert names("Released under the MIT License. Licensed under the Apache License, Version 2.0.") == ["MIT", "Apache-2.0"]
    assert names("This is released under the MIT License. It is released under the MIT License too, the end.") == ["MIT", "MIT"]
    assert names(f"{NOTICES['MIT']} " * 5 + f"{HEADERS['GPL-3.0']} {NOTICES['CC-BY-4.0']} {TEXTS['BSD-3-Clause']}") == ["MIT"] * 5 + ["GPL-3.0", "CC-BY-4.0", "BSD-3-Clause"]


def test_texts_close_to_a_notice_name_no_other_license():
    scanner = licenses.Scanner(licenses.TEMPLATES)
    affero = licenses.HEADERS["GPL-3.0"].replace("GNU General", "GNU Affero General")
    for text in ("The prisoner was released under the new license.", "Released under the ISC License.", "Released under the BSD 2-Clause License.",
                 "Licensed under CC BY-NC-ND 4.0.", affero, "This work is licensed under the GNU Affero General Public License, version 3."):
        assert scanner.scan(text) == [], text
    for text, name in (("It was released under the MIT license", "MIT"), ("This book is licensed under the GNU General Public License, version 2!", "GPL-2.0"),
                       ("Released under a BSD 3-Clause License.", "BSD-3-Clause"), (licenses.HEADERS["GPL-3.0"], "GPL-3.0"), (licenses.HEADERS["LGPL-3.0"], "LGPL-3.0"),
                       (licenses.HEADERS["GPL-2.0"].replace("useful", "of use"), "GPL-2.0"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0")):
        assert [hit[0] for hit in scanner.scan(text)] == [name], text
