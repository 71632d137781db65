"""Test token alignment against a brute-force reference that encodes full texts and compares byte ranges."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, groupby

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slotmill.llm import alignment, plans, presets
from slotmill.llm.tokenizer_pairs import TokenizerPair
from slotmill.operators.evaluation import materialize, create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


@cache
def libraries():
    path_a, path_b = (
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in presets.ALIGNED_TOKENIZERS
    )
    byte_level_tokenizer = Tokenizer.from_file(path_a)
    byte_level_tokenizer.encode_special_tokens = True
    return byte_level_tokenizer, SentencePieceProcessor(model_file=path_b)


def compute_groups_and_links(text) -> tuple[list, list]:
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text or "")
    pieces = [
        (tokenizer_b.id_to_piece(token_id), tokenizer_b.is_byte(token_id))
        for token_id in ids_b
    ]
    bytes_b = [
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in pieces
    ]
    if not text or b"".join(bytes_b) != f" {text}".encode():
        return [], []
    ids_a = encoding.ids
    token_lengths = ([*map(len, encoding.tokens)], [*map(len, bytes_b)])
    shared_boundaries = {*accumulate(token_lengths[0])} & {
        *accumulate(token_lengths[1])
    }
    token_groups = []
    for ids, lengths in zip((ids_a, ids_b), token_lengths):
        group_ids = accumulate(
            (end in shared_boundaries for end in accumulate(lengths)), initial=0
        )
        token_groups.append(
            [
                [token for token, _ in group]
                for _, group in groupby(zip(ids, group_ids), lambda pair: pair[1])
            ]
        )
    byte_to_token = [
        [index for index, size in enumerate(lengths) for _ in range(size)]
        for lengths in token_lengths
    ]
    return [*zip(*token_groups)], [
        (ids_a[index_a], ids_b[index_b])
        for index_a, index_b in set(zip(*byte_to_token))
    ]


def brute_force_alignment(texts) -> list[tuple]:
    aligned = [compute_groups_and_links(text) for text in texts]
    counts = Counter(pair for _, links in aligned for pair in set(links))
    max_counts = defaultdict(int)
    for (id_a, _), count in counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    return [
        (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(map(counts.get, links)),
            groups,
        )
        for groups, links in aligned
    ]


def test_token_alignments_plan_matches_brute_force(spark, folder, texts):
    def hash_groups(groups) -> str:
        serialized = ";".join(
            "|".join(",".join(map(str, token_ids)) for token_ids in group)
            for group in groups
        )
        return hashlib.sha256(serialized.encode()).hexdigest() if groups else ""

    expected = [
        (doc_id, *row[:-1], hash_groups(row[-1]))
        for doc_id, row in enumerate(brute_force_alignment(texts))
    ]
    assert_rows_equal(plans.token_alignments(spark, folder), expected)


def test_scores_unusual_whitespace_and_duplicates_with_and_without_broadcast(spark):
    # Intentionally garbled input: mixes whitespace variants with letters, symbols and special-token strings.
    fragments = [
        *"   \n\t\x00\x1c\x85\xa0 　aZ1.é—я漢😀",
        "'s",
        "the",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [None, "", " ", "a▁b c", "twice over", "twice over", "=" * 5000]
    records = [(text and text.encode(),) for text in texts] + [
        (b"cut \xf0\x9f\x98 short",)
    ]
    df = with_conflicting_columns(
        create_local_dataframe(spark, records, "text binary").repartition(2)
    )
    tokenizer_pair = TokenizerPair.named(*presets.ALIGNED_TOKENIZERS)
    expected = brute_force_alignment([*texts, None])
    aligned_df = materialize(alignment.align(df, tokenizer_pair, keep=["row", "a.b"]))
    counts_df = materialize(alignment.count_links(aligned_df))
    for broadcast_threshold in (alignment.MAX_BROADCAST_PAIRS, 0):
        scored_df = alignment.score_links(aligned_df, counts_df, broadcast_threshold)
        assert_rows_equal(
            scored_df.select(
                "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
            ),
            expected,
        )
    assert_rows_equal(
        alignment.score_links(aligned_df, counts_df.limit(0))
        .select("n_best", "count_sum")
        .distinct(),
        [(0, 0)],
    )
    empty_df = alignment.align(df.limit(0), tokenizer_pair, keep=())
    assert_rows_equal(
        alignment.score_links(empty_df, alignment.count_links(empty_df)), []
    )
