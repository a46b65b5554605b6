import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest
from pyarrow import parquet
from tokenizers import Tokenizer

from civiclake.llm.queries import VOCABULARY_FILE


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that gets a full text's token ids directly from `tokenizers`."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    )
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@pytest.fixture(scope="session")
def no_documents(medium: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory whose documents and labels tables have their schemas but no rows."""
    output_dir = tmp_path_factory.mktemp("no_documents")
    for name in ("documents.parquet", "labels.parquet"):
        parquet.write_table(
            parquet.read_schema(f"{medium}/{name}").empty_table(), output_dir / name
        )
    return str(output_dir)
