import base64
from pathlib import Path

import pytest
import tiktoken

from tillroll.llm import bpe, jobs


@pytest.fixture(scope="session")
def codec() -> bpe.BytePairCodec:
    return bpe.load_codec(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_FILE))


@pytest.fixture(scope="session")
def tiktoken_encoding() -> tiktoken.Encoding:
    """Build a reference tiktoken encoding from the same vocabulary as ``codec``."""
    lines = (
        Path(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_FILE)).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "public", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
