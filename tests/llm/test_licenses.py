"""Licence rules: ids in SPDX lines, and keywords that decide where a rule runs."""

import itertools
from re import _parser

from feedlake.llm import licenses


def labels(spark, texts):
    found = licenses.detect(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    return [[d.label for d in r.detections] for r in found]


def test_spdx_ids(spark):
    want = {"MIT": ["mit"], "Apache-2.0": ["apache-2.0"], "GPL-3.0-only": ["gpl-3"], "GPL-2.0+": ["gpl-2"], "LGPL-2.1-or-later": ["lgpl-2.1"], "BSD-3-Clause": ["bsd-3-clause"],
            "0BSD": ["bsd"], "MPL-2.0": ["mpl-2.0"], "CC-BY-SA-4.0": ["cc-by-sa-4.0"], "CC0-1.0": ["cc0-1.0"], "ISC": ["isc"], "(MIT OR Apache-2.0)": ["mit", "apache-2.0"]}
    assert labels(spark, [f"// SPDX-License-Identifier: {i}\nint main" for i in want]) == list(want.values())


def test_library_licence_is_not_the_general_one(spark):
    assert labels(spark, ["GNU Library General Public License, version 2", "the GNU Lesser General Public License"]) == [["lgpl-2"], ["lgpl"]]


def matches(parsed):
    """Texts that a parsed pattern matches, with each choice taken once."""
    parts = []
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            parts.append([chr(value)])
        elif kind == "IN":
            parts.append([chr(v) for k, v in value if str(k) == "LITERAL"] or ["x"])
        elif kind == "BRANCH":
            parts.append([m for branch in value[1] for m in matches(branch)])
        elif kind == "MAX_REPEAT":
            parts.append([""] * (value[0] == 0) + matches(value[2]))
        else:  # groups, and what must stand before
            parts.append(matches(value[-1]))
    return ["".join(x) for x in itertools.product(*parts)]


def test_every_match_holds_the_keyword_of_its_rule():
    assert not [(keyword, m) for _, keyword, pattern, _ in licenses.rules() for m in matches(_parser.parse(pattern)) if keyword not in m]
