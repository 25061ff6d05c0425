"""Aligned tokens against the public libraries and a plain walk over all byte positions."""

import collections
import hashlib
import os
import random

import pandas as pd
import pytest
import sentencepiece
import tokenizers

from memberflow.llm.token_alignment import BYTE_FILE, PIECE_FILE, align_tokens, alignment_report, overlapping_tokens, split_text


@pytest.fixture(scope="module")
def encode():
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))

    def sizes_a(text):
        # The byte-level characters stand for one byte each.
        return [len(a.id_to_token(i)) for i in a.encode(text, add_special_tokens=False).ids]

    def both(text):
        if not text or "▁" in text:
            return [], []
        left = a.encode(" " + text, add_special_tokens=False).ids
        right = b.encode(text)
        size_b = [1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in right]
        return list(zip(left, sizes_a(" " + text))), list(zip(right, size_b))
    return both


def ends(tokens):
    total, out = 0, {}
    for i, size in tokens:
        total += size
        out[total] = i
    return out


def plain(texts, encode):
    rows, counts = [], collections.Counter()
    for text in texts:
        a, b = (ends(side) for side in encode(text))
        common = sorted(a.keys() & b.keys())
        links = [(a[e], b[e]) for e in common]
        groups, start = [], 0
        for end in common:
            groups.append("|".join(",".join(str(i) for e, i in side.items() if start < e <= end) for side in (a, b)))
            start = end
        counts.update(links)
        rows.append((len(a), len(b), links, ";".join(groups)))
    best = collections.Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             text and hashlib.sha256(text.encode()).hexdigest()) for n_a, n_b, links, text in rows]


TEXTS = [None, "", " ", "\n", "a▁b", "<|endoftext|></s><unk>", "word", "  two  spaces ", "Straße 東京 🙂 naïve", "tab\tand\r\nline", "\x00\x1f",
         "the same words " * 3000, "x" * 3000, "it's 2,024.50 (ok)"]


def test_report_matches_the_libraries(spark, encode):
    rng = random.Random(3)
    words = "alignment of tokens between vocabularies is tested here with häufigen Wörtern et des mots français 123 4567 !? ... __init__".split()
    texts = TEXTS + [rng.choice([" ", "", "\n"]).join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, a string").repartition(3)
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    got = {r.doc_id: tuple(r[n] for n in names) for r in alignment_report(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts, encode)
    assert alignment_report(docs.limit(0)).collect() == []


def test_long_texts_are_cut_where_no_token_reaches(encode):
    text = "Some words, and more of them. " * 40 + "a  b c\n d e" * 9
    parts = split_text(text, 50)
    assert " ".join(parts) == text and len(parts) > 10
    whole = encode(text)
    assert [sum((encode(p)[side] for p in parts), []) for side in (0, 1)] == [*whole]


def test_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], "doc_id long, text string")
    rows = align_tokens(docs).collect()
    assert len(rows) == 3 and len({tuple(r.a_ids) for r in rows}) == 1


def test_overlaps_match_all_pairs():
    rng = random.Random(8)
    frames, sides = [], []
    for name in "ab":
        doc, start, end, base = [], [], [], 0
        for d, size in enumerate((30, 1, 55)):
            cuts = sorted({0, *(rng.randrange(size) for _ in range(12))})
            doc += [d] * len(cuts)
            start += [base + c for c in cuts]
            end += [base + c for c in (*cuts[1:], size)]
            base += size
        sides.append(list(zip(start, end)))
        frames.append(pd.DataFrame({"doc": doc, "start": start, f"{name}_end": end, name: range(len(doc))}))
    pairs = {(i, j) for i, (s, e) in enumerate(sides[0]) for j, (t, f) in enumerate(sides[1]) if s < f and t < e}
    found = overlapping_tokens(*frames)
    assert sorted(zip(found["a"], found["b"])) == sorted(pairs)
