import pytest

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = tuple("""
    row size score predicted witness fingerprint component_id shard slot copies copy target source_size secrets kept
    n_words token_ids decoded lang_pred held_out block stratum draw content count label id identity owner start end
    payload original _salt a.b
    """.split())


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
