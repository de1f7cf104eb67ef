"""The cosine against a dense computation, and scans of a made-up directory tree."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from setsearch.llm import license_index
from setsearch.llm.license_index import TemplateIndex
from setsearch.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    UNKNOWN_LICENSE,
    load_templates_with_full_texts,
)
from setsearch.llm.licenses import scan_licenses
from setsearch.sources.files import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    get_executed_plan,
    prose,
)
from tests.support import collect_sorted_tuples

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
WRAPPED_HEADER = """import os
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version.
"""


def make_files_df(spark, rows):
    numbered = [(number, *row) for number, row in enumerate(rows)]
    return create_literal_df(
        spark, numbered, "doc_id long, repo string, path string, text string"
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_similarity_is_the_cosine_of_tf_idf_vectors(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(license_index, "BROADCAST_ROWS", broadcast_rows)
    templates = {"x": "use it use freely", "y": "use it never", "z": "other"}
    passage = "use use use it freely today"
    terms = sorted({*passage.split(), "never", "other"})

    def unit_vector(text: str) -> np.ndarray:
        counts = Counter(text.split())
        rarity = [
            1
            + math.log(4 / (1 + sum(term in own.split() for own in templates.values())))
            for term in terms
        ]
        vector = (
            np.array(
                [1 + math.log(counts[term]) if counts[term] else 0 for term in terms]
            )
            * rarity
        )
        return vector / np.linalg.norm(vector)

    passages = create_literal_df(spark, [(passage,), (passage,)], "text string")
    index = TemplateIndex.of(
        create_literal_df(spark, list(templates.items()), "license string, text string")
    )
    found = index.match(passages)
    expected = [
        (name, pytest.approx(unit_vector(passage) @ unit_vector(templates[name])))
        for name in "xy"
    ]
    assert collect_sorted_tuples(
        found, "license", "similarity"
    ) == expected and "Python" not in get_executed_plan(found)


def test_every_wording_is_recognised_wherever_it_stands(spark):
    cases = [
        (f"{prose(1)}\n{' '.join(text.split())}\n{prose(2)}", name)
        for name, text in TEMPLATES
    ]
    cases += [
        (f"{prose(3, 30_000)}\n// {MIT}", "MIT"),
        (WRAPPED_HEADER + prose(4), "GPL-2.0"),
        (
            "All rights reserved.\nThis code is licensed under the Apache License, Version 2.0",
            "Apache-2.0",
        ),
        ("ALL RIGHTS RESERVED", ALL_RIGHTS_RESERVED),
        ("She lost her driving license under the bridge near MIT last year.", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    scanned = scan_licenses(
        make_files_df(spark, [("r", "file.txt", text) for text, _ in cases])
    )
    assert collect_by_doc_id(scanned, "license") == [name for _, name in cases]


def test_notices_are_recognised_among_other_words_of_their_line(spark):
    # The copyright holders and their notices are made up for this test.
    cases = [
        ("// Copyright (c) 2020 Acme Corp. Licensed under the MIT License.", "MIT"),
        ("Copyright (c) 2020 Acme Corp. MIT License.", "MIT"),
        (
            "This project is licensed under the MIT License - see the LICENSE file for details.",
            "MIT",
        ),
        ("Copyright (c) 2020 Acme Corp. All rights reserved.", ALL_RIGHTS_RESERVED),
        (
            "Copyright 2020 Acme Corp, all rights reserved worldwide",
            ALL_RIGHTS_RESERVED,
        ),
        (
            "# Acme widgets, all rights reserved, are released under\n# the ISC License since 2020",
            "ISC",
        ),
        (
            "Our lawyers have compared the MIT License with several others.",
            "Apache-2.0",
        ),
    ]
    for number, (name, text) in enumerate(TEMPLATES):
        cases.append(
            (
                f"{'before ' * 7 * number}{' '.join(text.split()).rstrip('.')} and other words after",
                name,
            )
        )
    tree = make_files_df(
        spark,
        [*(("r", "file.txt", text) for text, _ in cases), ("r", "LICENSE", APACHE)],
    )
    assert collect_by_doc_id(scan_licenses(tree), "license")[:-1] == [
        name for _, name in cases
    ]


def test_names_and_versions_must_agree_and_a_licence_file_is_what_it_first_states(
    spark,
):
    # These are made-up abridgements: a real title, and then a quotation of another licence.
    quoting = f"\n\n{prose(5)}\n\n{APACHE}\n\n{WRAPPED_HEADER}"
    licence_files = {
        "MOZILLA PUBLIC LICENSE\n  Version 1.1": "MPL-1.1",
        "\n GNU GENERAL PUBLIC LICENSE\n Version 1, February 1989": "GPL-1.0",
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991": "LGPL-2.0",
        "All rights reserved.\n\nGNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999": "LGPL-2.1",
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 9, 29 June 2007": UNKNOWN_LICENSE,
        "Creative Commons Legal Code\n\nCC0 1.0 Universal": "CC0-1.0",
    }
    headers = {
        "This work is licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "This work is licensed under CC BY-NC-ND 2.5.": UNKNOWN_LICENSE,
        "This file is not licensed under the MIT License. All rights reserved.": ALL_RIGHTS_RESERVED,
        "It is no longer released under the GPLv2, but licensed under the MIT License.": "MIT",
        WRAPPED_HEADER.replace("version 2", "version 7"): UNKNOWN_LICENSE,
    }
    rows = [(None, "LICENSE", title + quoting) for title in licence_files] + [
        (None, "a.c", text) for text in headers
    ]
    assert collect_by_doc_id(scan_licenses(make_files_df(spark, rows)), "license") == [
        *licence_files.values(),
        *headers.values(),
    ]


def test_own_templates_need_no_legal_words_and_a_whole_file_outranks_its_parts(spark):
    motto = "Do as you please, friend"
    whole = f"Do as you please, friend\n\n{prose(6, 300)}"
    templates = create_literal_df(
        spark,
        [("Motto", motto), ("Whole", whole), (None, "x")],
        "license string, text string",
    )
    rows = [
        ("a", "notes", f"{prose(7)}\n{motto}"),
        ("b", "LICENSE", whole[:-200]),
        ("c", "notes", MIT),
    ]
    assert collect_by_doc_id(
        scan_licenses(make_files_df(spark, rows), templates), "license"
    ) == ["Motto", "Whole", None]


def test_full_texts_tell_versions_apart_and_outrank_a_quoted_licence(spark, tmp_path):
    # The Garden licences are made up for this test. Their versions differ in the title and the last sentence.
    terms = f"{APACHE}\n\n{prose(8, 400)}\n\n"
    versions = {
        number: f"Garden License {number}\n\n{terms}{prose(int(number[-1]), 8)}"
        for number in ("1.2", "1.3")
    }
    (tmp_path / "Garden-1.2.txt").write_text(versions["1.2"], "utf-8")
    (tmp_path / "Garden-1.3").write_text(versions["1.3"], "utf-8")
    cases = {
        f"Copyright 2020 Acme Corp.\n\n{versions['1.2']}": "Garden-1.2",
        versions["1.3"].replace(" ", "\n  "): "Garden-1.3",
        versions["1.3"].replace("1.3", "9.9"): UNKNOWN_LICENSE,
        MIT: "MIT",
    }
    tree = make_files_df(spark, [(None, "COPYING", text) for text in cases])
    assert collect_by_doc_id(
        scan_licenses(tree, load_templates_with_full_texts(spark, str(tmp_path))),
        "license",
    ) == list(cases.values())


def test_files_inherit_from_the_nearest_licence_file_of_their_repository(spark):
    nothing = (None, None, None)
    cases = {
        ("r", "LICENSE", MIT): ("MIT", "license file", "LICENSE"),
        ("r", "a/b/c/deep.py", "code"): ("MIT", "inherited", "LICENSE"),
        ("r", "/lib//COPYING.txt", APACHE): (
            "Apache-2.0",
            "license file",
            "lib/COPYING.txt",
        ),
        ("r", "lib/LICENSE-MIT", MIT): ("MIT", "license file", "lib/LICENSE-MIT"),
        ("r", "lib/x/y.py", None): ("Apache-2.0", "inherited", "lib/COPYING.txt"),
        ("r", "lib/x/license.py", MIT): ("MIT", "header", "lib/x/license.py"),
        ("r", "lib/z/LICENSE", "licence to be decided"): (
            UNKNOWN_LICENSE,
            "license file",
            "lib/z/LICENSE",
        ),
        ("r", "lib/z/y.py", "code"): (UNKNOWN_LICENSE, "inherited", "lib/z/LICENSE"),
        ("r", "library/y.py", ""): ("MIT", "inherited", "LICENSE"),
        ("r", None, "code"): nothing,
        ("other", "lib/y.py", "code"): nothing,
        (None, "LICENSE", APACHE): ("Apache-2.0", "license file", "LICENSE"),
        (None, "y.py", "code"): nothing,
    }
    tree = make_files_df(spark, cases).withColumns(
        {name: lit("clash") for name in ("license", "directory", "evidence")}
    )
    found = collect_by_doc_id(
        scan_licenses(tree.unionAll(tree)), "license", "origin", "license_path"
    )
    assert found[::2] == found[1::2] == list(cases.values())


def test_empty_files_and_empty_templates(spark):
    no_templates = create_literal_df(spark, [], "license string, text string")
    tree = make_files_df(spark, [("r", "LICENSE", MIT), ("other", "a.py", MIT)])
    assert collect_by_doc_id(scan_licenses(tree, no_templates), "license") == [
        UNKNOWN_LICENSE,
        None,
    ]
    assert scan_licenses(make_files_df(spark, [])).isEmpty()
