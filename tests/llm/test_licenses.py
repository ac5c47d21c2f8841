"""Tests for license scanning against a brute-force matcher with no keyword prefilter or bounded search window."""

import re

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_on_texts,
    random_fragment_texts,
)
from tests.support import get_query_plan, collect_rows
from vulnlake.llm import jobs
from vulnlake.llm.license_rules import RULES
from vulnlake.llm.licenses import scan_licenses

GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the\n"
    " * GNU {}General Public License as published by the Free Software Foundation; {}."
)
OR_LATER = "either version {} of the License, or (at your option) any later version"
LICENSE_CASES = {
    GNU_NOTICE.format("", OR_LATER.format("3")): ["gpl-3.0-or-later"],
    GNU_NOTICE.format("", OR_LATER.format("2")): ["gpl-2.0-or-later"],
    GNU_NOTICE.format("", "version 2 of the License"): ["gpl-2.0"],
    GNU_NOTICE.format("", "see the file COPYING"): ["gpl"],
    GNU_NOTICE.format("Lesser ", OR_LATER.format("2.1")): ["lgpl-2.1-or-later"],
    GNU_NOTICE.format("Lesser ", "version 3"): ["lgpl-3.0"],
    GNU_NOTICE.format("Library ", OR_LATER.format("2")): ["lgpl-2.0-or-later"],
    GNU_NOTICE.format("Affero ", OR_LATER.format("3")): ["agpl-3.0-or-later"],
    "LGPL-2.1-or-later OR MPL-2.0 OR EPL-2.0": [
        "lgpl-2.1-or-later",
        "mpl-2.0",
        "epl-2.0",
    ],
    "License: GPLv2 or later": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "SPDX-License-Identifier: BSD-2-Clause-Patent": ["bsd-2-clause-patent"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": [
        "mit"
    ],
    "Redistribution and use in source and binary forms, with or without modification, are permitted": [
        "bsd"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "mpl-2.0"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Distributed under the Boost Software License, Version 1.0.": ["boost"],
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": [
        "ofl-1.1"
    ],
    "under the terms of the GNU Free Documentation License, Version 1.3": ["gfdl-1.3"],
    "You may redistribute it under the same terms as the Perl 5 programming language system itself.": [
        "perl"
    ],
    "Contains public sector information licensed under the Open Government Licence v3.0.": [
        "ogl-uk-3.0"
    ],
    "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": [
        "cc-by-nc-nd"
    ],
    "Veröffentlicht unter der MIT-Lizenz. Alle Rechte vorbehalten.": [
        "mit",
        "all-rights-reserved",
    ],
    "Unauthorized copying of this file, via any medium, is strictly prohibited": [
        "proprietary"
    ],
    "Ein Agent mit Lizenz; the poet took artistic license; an Apache 2 server; the House of Commons": [],
    "Released under the MIT\nLicense.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "all-rights-reserved",
    ],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "No part of this printed book may be reproduced": ["proprietary"],
    "Tous droits réservés": ["all-rights-reserved"],
    "BSD-3-Clause or the MIT license": ["bsd-3-clause", "mit"],
    "Kaffee mit Milch; submit license; MİT license; the general public licensed it": [],
}
FRAGMENTS = "GNU |Lesser |General Public License|, |version 3 |v2.1 |MIT |License |Apache-|under |CC BY|-NC |GPL |é|\n"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_match(text, patterns):
    normalized = " ".join(split_words(text))
    detections = []
    for priority, pattern in enumerate(patterns):
        for match in pattern.finditer(normalized):
            start = normalized.count(" ", 0, match.start())
            detections.append((start, start + match[0].count(" ") + 1, priority))
    outermost = [
        a
        for a in detections
        if not any(b[0] <= a[0] and a[1] <= b[1] and b[:2] != a[:2] for b in detections)
    ]
    resolved = [
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in outermost)
    ]
    return len(split_words(text)), sorted(detections), sorted(resolved)


def test_overlapping_detections_resolve_to_the_most_specific_license(spark):
    scans = evaluate_on_texts(spark, list(LICENSE_CASES), scan_licenses)
    assert [
        [detection["label"] for detection in scan["licenses"]] for scan in scans
    ] == list(LICENSE_CASES.values())
    assert all(
        (scan["score"] > 0) == bool(scan["licenses"]) and scan["score"] <= 1
        for scan in scans
    )


def test_notices_with_unicode_punctuation_are_labeled_but_not_counted_as_mentions(lake):
    texts = [
        "the “MIT License”",
        "Apache\xa0License,\xa0Version\xa02.0",
        "«CC BY–NC–SA 4.0» — MIT License",
        "“x”",
    ]
    documents(lake.spark, texts).write.parquet(str(lake.data / "documents.parquet"))
    assert sorted(tuple(row.values())[:-1] for row in lake.rows(jobs.license_scan)) == [
        (0, 3, 0, None, None, "", "mit"),
        (1, 3, 0, None, None, "", "apache-2.0"),
        (2, 7, 1, 5, 5, "mit", "cc-by-nc-sa,mit"),
        (3, 1, 0, None, None, "", ""),
    ]


def test_scan_matches_brute_force(spark):
    patterns = [
        re.compile(rf"(?<![^ ])(?:{rule.pattern.replace('~', '[^ ]+')})(?![^ ])")
        for rule in RULES
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *LICENSE_CASES,
        *random_fragment_texts(FRAGMENTS.split("|"), 300, 40),
        *(rule.pattern for rule in RULES),
    ]
    for text, scan in zip(texts, evaluate_on_texts(spark, texts, scan_licenses)):
        spans = (
            [tuple(detection.values())[:3] for detection in scan[field]]
            for field in ("detections", "licenses")
        )
        assert (scan["n_words"], *spans) == brute_force_match(text, patterns), text


def test_every_rule_alternative_requires_its_keyword():
    assert len(RULES) > 200
    for rule in RULES:
        required = rule.pattern
        while "(" in required:
            required = re.sub(r"\([^()]*\)(?:\?|\{.*?\})?", " ", required)
        assert all(
            rule.keyword in branch.split() for branch in required.split("|")
        ), rule


def test_job_counts_all_mentions_without_python_udfs_or_joins(lake):
    texts = [
        None,
        "x: GNU Lesser General Public License or MIT_license",
        "Apache License, " * 20_000,
    ]
    documents(lake.spark, texts).write.parquet(str(lake.data / "documents.parquet"))
    result_df = lake.run(jobs.license_scan)
    assert sorted(tuple(row.values()) for row in collect_rows(result_df)) == [
        (0, 0, 0, None, None, "", "", 0.0),
        (1, 9, 2, 3, 7, "gpl,mit", "gpl,lgpl,mit", 0.8),
        (2, 40_000, 20_000, 0, 39_998, "apache", "apache", 0.8),
    ]
    assert not re.search("Python|Arrow|Pandas|Join", get_query_plan(result_df))
