import pytest
from pyspark.sql import functions as F

from ashpanel.llm.licenses import NoticeClassifier, document_licenses, scan_licenses


@pytest.fixture(scope="module")
def model():
    return NoticeClassifier()


# made-up notices, worded or framed otherwise than in the templates
HELD_OUT = {
    "(c) 2019 by the team, all rights reserved": ["all-rights-reserved"],
    "The texts are released under the MIT license, see below.": ["mit"],
    "NOTE: this work is licensed under the GNU General Public License, version 2": ["gpl"],
    "licensed under cc by-sa 4.0": ["cc-by-sa"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "He has a license to drive and all rights of a member.": [],
    "The public library was licensed to lend films.": [],
    "und alle Rechte der Mitglieder": [],
}


def test_held_out_notices(model):
    found = model.notices(list(HELD_OUT))
    assert [[n["family"] for n in notices] for notices in found] == list(HELD_OUT.values())


# made-up files that give a licence in its usual words
NAMED = {
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published": ["lgpl"],
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": ["lgpl"],
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": ["agpl"],
    "The photos are licensed under CC BY-ND 4.0": ["cc-by-nd"],
    "Text licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.": ["cc-by-nc-nd"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": ["isc"],
    "are made available under the terms of the Eclipse Public License 2.0 which is available at the site": ["epl-2.0"],
    "This is free and unencumbered software released into the public domain.": ["public-domain"],
    "// SPDX-License-Identifier: MIT": ["mit"],
    "# SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
    "SPDX-License-Identifier: CC-BY-NC-SA-4.0": ["cc-by-nc-sa"],
}


def test_every_notice_gets_its_own_family(model):
    found = model.notices(list(NAMED))
    assert {text: [n["family"] for n in notices] for text, notices in zip(NAMED, found, strict=True)} == NAMED


def test_place_of_a_notice(model):
    text = "é ü\n\n  Released under the MIT License.\nmore text"
    (notice,) = model.notices([text])[0]
    assert text[notice["start"] : notice["end"]].strip(". ") == "Released under the MIT License"


# made-up files with common notices
def test_wrapped_notices_and_several_in_a_line(model):
    header = """# tool.py
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License."""
    texts = [
        header, "The map was drawn by hand and is now released\nunder the MIT\nLicense. It shows the coast.",
        "Licensed under the MIT license or licensed under the Apache License, Version 2.0.", "Released under\n\nthe MIT License", "It was released under", "the MIT License",
        "Released under the MIT License. All rights reserved.",
    ]
    found = [sorted(n["family"] for n in notices) for notices in model.notices(texts)]
    assert found == [["gpl"], ["mit"], ["apache-2.0", "mit"], [], [], [], ["all-rights-reserved", "mit"]]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "All rights reserved."), (3, "All rights reserved."), (4, "word " * 50_000 + "\nReleased under the MIT License."), (None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("families", F.lit(1))
    found = sorted((r.doc_id or 0, r.families) for r in scan_licenses(frame).collect())
    assert found == [(0, []), (1, []), (2, []), (3, ["all-rights-reserved"]), (3, ["all-rights-reserved"]), (4, ["mit"])]
    assert scan_licenses(frame.limit(0)).count() == 0


def test_documents_with_notices_are_found(spark, data_root):
    path = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    phrases = {"Released under the MIT License.": "mit", "Licensed under the Apache License": "apache-2.0", "GNU General Public License": "gpl", "All rights reserved.": "all-rights-reserved", "CC BY-NC": "cc-by-nc"}
    found = {r.doc_id: r.families for r in document_licenses(spark, path).collect()}
    assert found == {k: sorted(f for p, f in phrases.items() if p in t) for k, t in texts.items()}
