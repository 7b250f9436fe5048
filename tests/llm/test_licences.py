"""Tests for licence detection, using standard notices with fictional copyright holders."""

from __future__ import annotations

from claimyard.llm import queries
from claimyard.llm.licences import UNRECOGNISED, scan_licences
from tests.compare import get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    prose,
    with_colliding_columns,
)

_BSD = [
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright notice.\n",
    " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n",
    " * 3. Neither the name of Orley nor the names of its contributors may be used to\n"
    " *    endorse or promote products without specific prior written permission.\n",
]
_MIT = """Copyright (c) 2020 Ann Orley

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
_GPL = """# This program is free software; you can redistribute it and/or modify it
# under the terms of the GNU General Public License as published by the Free Software
# Foundation; either version 2 of the License, or (at your option) any later version."""

_CASES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0 copyleft",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0 permissive",
    "junk | junk\nReleased under the MIT Licence\nmore junk": "MIT permissive",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0 restricted",
    "Available under Creative Commons Attribution-ShareAlike 3.0.": "CC-BY-SA-3.0 copyleft",
    "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later copyleft",
    "# SPDX-License-Identifier: MIT\nimport os": "MIT permissive",
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0 copyleft",
    "© 2020 Orley. ALL RIGHTS RESERVED!": "All-Rights-Reserved proprietary",
    "All rights reserved.\n" + "".join(_BSD): "BSD-3-Clause permissive",
    "".join(_BSD[:3]): "BSD-2-Clause permissive",
    "".join(_BSD[::-1]): "unknown",
    _MIT: "MIT permissive",
    " ".join(_MIT.split()): "MIT permissive",
    _GPL: "GPL-2.0-or-later copyleft",
    f"{_MIT} {prose(1, 30_000)}. Parts are licensed under GPLv3.": "MIT GPL-3.0 copyleft",
    "Distributed under the terms of the GNU GPL v2.": "GPL-2.0 copyleft",
    "This file is covered by the GPLv3.": "GPL-3.0 copyleft",
    "This code is subject to the MPL 2.0.": "MPL-2.0 copyleft",
    "Text is available under the terms of CC BY-NC 4.0.": "CC-BY-NC-4.0 restricted",
    "Ask Orley about the LGPL.": "unknown",
    "A simple reply was published by MIT Press.": "none",
    "This is not licensed under the MIT License.": "unknown",
    "She lost her driving licence at MIT.": "unknown",
    "Das ist mit der Apache nicht zu machen, sagt der Pilot am Morgen.": "none",
} | dict.fromkeys(EDGE_CASE_TEXTS, "none")


def test_detects_licences_from_sentence_sequences(spark):
    docs = make_documents(spark, [(None, text) for text in [*_CASES, _MIT]])
    scanned_df = scan_licences(
        with_colliding_columns(docs, "licences", "sentence_ids", "s", "rule", "state")
    )
    rows = scanned_df.collect()
    assert {row.text: " ".join([*row.licences, row.category]) for row in rows} == _CASES
    assert rows[-1].sentence_ids == ["Copyright", "MitPermission", "MitNotice", "AsIs"]
    assert len(rows) == len(_CASES) + 1
    assert_colliding_columns_preserved(rows)


def test_prefilter_does_not_change_results(spark):
    verbs = "Licensed Released Distributed Published Available Provided Covered Offered".split()
    grant_phrases = [
        f"{verb} {connector}"
        for verb in verbs
        for connector in ("by", "under the terms of the")
    ]
    grant_phrases += [
        "Modify it under a",
        "Subject to the",
        "Governed by an",
        "License:",
    ]
    licence_names = """GPLv3, AGPL, LGPL 2.1+, GFDL, CC BY-SA, CC Attribution, CC0, Apache 2, MPLv2, EPL1.0,
    Mozilla Public 2.0, Eclipse Public 2.0, BSD, new BSD, 2-clause BSD, MIT, ISC""".split(
        ","
    )
    known_sentences = [
        f"{grant} {name.strip()}." for grant in grant_phrases for name in licence_names
    ]
    known_sentences += [
        "It may not be used to endorse or promote products.",
        "All advertising materials mentioning features say so.",
        "This work is in the public domain.",
        "It is provided as is.",
        "In no event shall Orley be liable.",
        "It may not be copied.",
        "No part of it may be reproduced.",
        "All rights reserved.",
    ]
    known_sentences += [text.replace(" ", "_") for text in known_sentences]
    docs = make_documents(spark, enumerate([*known_sentences, *_CASES]))
    unfiltered = scan_licences(docs, sentence_words=[""]).collect()
    assert all(
        row.sentence_ids not in ([], [UNRECOGNISED])
        for row in unfiltered[: len(known_sentences)]
    )
    assert scan_licences(docs).collect() == unfiltered


def test_report_detects_every_licence_notice_with_built_in_expressions(
    spark, corpus_dir, corpus_texts
):
    notices = {
        "GPL-3.0": "GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "CC BY-NC 4.0.",
        "Apache-2.0": "Apache License, Version 2.0.",
        "MIT": "the MIT License.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    report_df = queries.document_licences(spark, corpus_dir)
    for row in report_df.collect():
        expected = [
            name
            for name, notice in notices.items()
            if notice in corpus_texts[row.doc_id]
        ]
        assert row.licences == ",".join(expected)
    assert not any(
        node in get_query_plan(report_df) for node in ("Python", "Arrow", "Exchange")
    )
