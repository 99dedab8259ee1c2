"""Licence notices and expressions. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from isoterma.llm import licenses


@pytest.mark.parametrize(
    ("text", "expression", "labels", "restriction"),
    [
        (": mit or gpl-2.0-only", "mit or gpl-2.0-only", {"mit"}, 0.1),
        (" apache-2.0 and mit or gpl-3.0", "apache-2.0 and mit or gpl-3.0", {"apache", "mit"}, 0.2),
        (" apache-2.0 and (mit or gpl-3.0) */", "apache-2.0 and (mit or gpl-3.0)", {"apache", "mit"}, 0.2),
        (" gpl-2.0+ with classpath-exception-2.0 and mit", "gpl-2.0+ with classpath-exception-2.0 and mit", {"gpl", "mit"}, 0.35),
        (" mit this file is", "mit", {"mit"}, 0.1),
        (" (mit or (gpl-3.0 and (", "(mit or (gpl-3.0", {"mit"}, 0.1),
        (" houserule-7", "houserule-7", {"other"}, 0.5),
    ],
)
def test_expressions(text, expression, labels, restriction):
    found, terms = licenses.evaluate(text)
    assert (found, terms.labels) == (expression, labels) and terms.restriction == pytest.approx(restriction)


@pytest.mark.parametrize("text", ["", " (", " or mit", " ) mit"])
def test_texts_without_an_expression(text):
    assert licenses.evaluate(text) is None


@pytest.mark.parametrize("piece", [1 << 20, 5])
def test_every_place_is_found(monkeypatch, piece):
    monkeypatch.setattr(licenses, "PIECE", piece)
    text = "cc-by, cc  by cc! All Rights\nreserved äcc by xcc by".lower().encode()
    assert licenses.find_phrases(text, ("cc by", "all rights reserved", "by cc")) == (
        12,
        [("cc by", 0), ("by cc", 1), ("cc by", 2), ("by cc", 3), ("all rights reserved", 5)],
    )
    assert licenses.find_phrases(b" ,. ", ("cc by",)) == (0, [])


def test_documents(spark, tmp_path):
    texts = [
        "Café under the GNU General Public License. All rights reserved. CC BY 4.0",
        "// SPDX-License-Identifier: MIT OR GPL-2.0-only\n// SPDX-License-Identifier: ISC\ncode",
        None,
        "",
        "nothing here",
    ]
    docs = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, places string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in licenses.document_licences(spark, str(tmp_path)).collect()}
    assert found == {
        0: (14, 3, 4, 10, "cc-by,gpl,reserved", "cc-by,gpl,reserved", 1.0),
        1: (14, 0, None, None, "", "isc,mit", 0.1),
        2: (0, 0, None, None, "", "", 0.0),
        3: (0, 0, None, None, "", "", 0.0),
        4: (2, 0, None, None, "", "", 0.0),
    }
