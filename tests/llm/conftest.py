"""Shared fixtures for the synthetic text corpus and its data directory."""

import pytest

from tests.llm.corpus import generate_synthetic_corpus, write_corpus


@pytest.fixture(scope="session")
def corpus():
    return generate_synthetic_corpus()


@pytest.fixture(scope="session")
def corpus_folder(corpus, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), **corpus)
