import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from foldwise.llm.packing import pack, tokenized_pieces
from foldwise.llm.pattern_plan import plan_layout

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "  \n ", "Don't STOP 12 words", "İstanbul ΑΣ. é é 日本語 😀", "a\x01b \x01", "word " * 300, "<|endoftext|>"]


def test_pieces_hold_the_tokenizers_ids(frame):
    docs = frame([(i, text, "x") for i, text in enumerate(TEXTS * 2)], "doc_id long, text string, length string")
    rows = tokenized_pieces(docs, TOKENIZER, capacity=64).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(TEXTS * 2):
        own = [r for r in rows if r.doc_id == i]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == list(range(0, len(ids), 64))
        assert all(zlib.crc32(r.ids) >= 0 and len(r.ids) == 4 * r.length for r in own)


def test_sequences_are_full_and_gapless(frame):
    lengths = np.random.default_rng(0).integers(1, 101, 3000).tolist() + [100] * 50
    packed = pack(frame([(i, n) for i, n in enumerate(lengths)], "id long, length long").repartition(5), 100).toPandas()
    assert sorted(packed.id) == list(range(len(lengths)))
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 100
    assert packed.sequence_id.nunique() <= np.ceil(sum(lengths) / 100) * 1.025


def test_plan_of_few_lengths():
    assert plan_layout({6: 3, 4: 3}, 10).sequences == 3
    assert plan_layout({7: 5}, 10).sequences == 5
    assert plan_layout({10: 2, 1: 1}, 10).sequences == 3


def test_plan_beats_greedy_filling_where_sizes_need_matching():
    lengths, counts = np.unique(np.random.default_rng(1).integers(300, 900, 20000), return_counts=True)
    sequences = plan_layout(dict(zip(lengths.tolist(), counts.tolist())), 2048).sequences
    assert sequences < 6000  # longest first, best fit: 6030; total length: 5861


def test_empty_table(frame):
    assert pack(frame([], "id long, length long"), 10).columns == ["id", "length", "sequence_id", "offset"]
