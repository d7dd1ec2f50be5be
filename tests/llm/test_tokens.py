"""Token counts and token alignment against the tokenizer libraries and plain loops."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from geosift.llm import token_alignment, token_counts
from geosift.llm.tokenizer_files import byte_tokens, default_encoder, parts, tokenizer_file

#: Made-up texts: nulls, repeats, control and special strings, bytes that are no whole character.
TEXTS = [
    None,
    "",
    " ",
    "the cat sat on the mat",
    "the cat sat on the mat",
    "  two  spaces\tand\n\nlines  ",
    "special <|endoftext|> and <s> </s> <0x41> inside",
    "a▁b c",
    "a b c",
    "Käse, 東京都 🦊 ﬁ   é",
    "=" * 700,
    "nothing\x00here",
    "word " * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, text, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, digest string").repartition(3)


def sentencepiece():
    return tokenizer_file("piece_bpe_32k.model")


def byte_level():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("file", [sentencepiece, byte_level, lambda: tokenizer_file("word_bpe_49k.json")])
def test_parts_give_the_tokens_of_the_whole_text(file):
    text = "some words, a▁ b  and\t more \n\n" * 40 + "x" * 500 + " end " * 30
    pieces = list(parts(text, 90))
    assert "".join(pieces) == text and len(pieces) > 10
    encode, spaced = default_encoder(file()), file().sentencepiece
    cut = [i for n, piece in enumerate(pieces) for i in encode(piece[1:] if n and spaced else piece)]
    assert cut == encode(text)


def test_counts_are_those_of_the_library_and_are_kept(spark, docs, tmp_path):
    from sentencepiece import SentencePieceProcessor

    file, cache = sentencepiece(), str(tmp_path / "counts")
    library = SentencePieceProcessor(model_proto=file.content)
    want = sorted((len((t or "").encode()), len(library.encode(t or ""))) for t in [*TEXTS, TEXTS[3]])
    found = token_counts.counted(docs, file, cache, ["doc_id"])
    assert sorted((r.n_bytes, r.n_tokens) for r in found.collect()) == want
    # Texts that differ only in how a space is written share a count, null and empty too.
    assert spark.read.parquet(cache).count() == len(TEXTS) - 3
    more = docs.unionByName(docs.limit(1).selectExpr("99L AS doc_id", "'one more text' AS text", "digest"))
    assert token_counts.counted(more, file, cache, ["doc_id"]).count() == len(want) + 1
    assert spark.read.parquet(cache).count() == len(TEXTS) - 2


def test_counts_come_from_the_table_if_it_has_them(spark, docs, tmp_path):
    file, cache = sentencepiece(), str(tmp_path / "counts")
    token_counts.counted(docs, file, cache, ["doc_id"])
    changed = str(tmp_path / "changed")
    spark.read.parquet(cache).selectExpr("digest", "n_tokens + 1000 AS n_tokens", "tokenizer").write.partitionBy("tokenizer").parquet(changed)
    assert token_counts.counted(docs, file, changed, ["doc_id"]).where("n_tokens < 1000").count() == 0
    other = token_counts.counted(docs, byte_level(), changed, ["doc_id"])  # another tokenizer has none there
    assert other.where("n_tokens >= 1000").count() == 1


def plain_alignment(texts):
    """Groups and links of each text by a loop over its tokens."""
    (first, first_bytes), (second, second_bytes) = byte_tokens(byte_level()), byte_tokens(sentencepiece())
    found = []
    for text in texts:
        a, b = (first(" " + text), second(text)) if text else ([], [])
        spelled = [b"".join(table[i] for i in ids) for ids, table in ((a, first_bytes), (b, second_bytes))]
        if spelled != [(" " + text).encode()] * 2 if text else True:
            found.append(([], [], [], []))
            continue
        spans = []
        for ids, table in ((a, first_bytes), (b, second_bytes)):
            at, out = 0, []
            for i in ids:
                out.append((i, at, at + len(table[i])))
                at += len(table[i])
            spans.append(out)
        ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        found.append((a, b, groups, links))
    return found


@pytest.mark.parametrize("most", [1 << 19, 20])
def test_alignment(docs, most):
    texts = [t[:2000] if t else t for t in TEXTS]
    rows = plain_alignment([*texts, texts[3]])
    counts = Counter(link for *_, links in rows for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    want = sorted(
        (len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for a, b, groups, links in rows
    )
    short = docs.selectExpr("doc_id", "substring(text, 1, 2000) AS text", "digest AS n_a")
    found = token_alignment.alignment(short, byte_level(), sentencepiece(), ["doc_id", "n_a"], most=most)
    assert sorted(tuple(r)[1:] for r in found.collect()) == want
    assert sum(not groups for _, _, groups, _ in rows) == 3  # null, empty, and the one with U+2581


def test_empty_tables(docs, tmp_path):
    none = docs.limit(0)
    assert token_counts.counted(none, sentencepiece(), str(tmp_path / "counts"), ["doc_id"]).count() == 0
    assert token_alignment.alignment(none, byte_level(), sentencepiece(), ["doc_id"]).count() == 0
