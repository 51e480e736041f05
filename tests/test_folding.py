"""Folding whole batches, on texts made up for the test."""

import pandas as pd

from kurikat.functions import text


def test_batches_fold_like_single_texts(monkeypatch):
    taken = []
    fold_texts = text.fold_texts
    monkeypatch.setattr(text, "fold_texts", lambda values: taken.append(len(values)) or fold_texts(values))
    values = pd.Series(["Žltý KÔŇ", None, "", "straße ﬁ"] * 300, index=range(5, 1205))
    folded = text._fold_udf.func(values)
    assert folded.tolist() == ["zlty kon", "", "", "strasse fi"] * 300
    assert max(taken) <= text.FOLDED_TOGETHER < len(values) and sum(taken) == len(values)
    assert text._fold_udf.func(values[:0]).tolist() == []


def test_a_character_is_folded_once_for_a_whole_batch(monkeypatch):
    seen = []
    fold_character = text._fold_character
    monkeypatch.setattr(text, "_fold_character", lambda c: seen.append(c) or fold_character(c))
    values = pd.Series(["½ Ľan… e\u0301", "ŉ 한 ﷺ", None, "\u0301"] * 50)
    assert text.fold_texts(values).tolist() == ["1\u20442 lan... e", "\u02bcn \u1112\u1161\u11ab \u0635\u0644\u0649 \u0627\u0644\u0644\u0647 \u0639\u0644\u064a\u0647 \u0648\u0633\u0644\u0645", "", ""] * 50
    assert len(seen) == len(set(seen))
