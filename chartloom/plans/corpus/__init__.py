"""Jobs for processing text corpora."""

from chartloom.plans.corpus.articles import load_article_csv
from chartloom.plans.corpus.questions import named_word_questions
from chartloom.plans.corpus.words import (
    clean_corpus_tokens,
    similar_words,
    top_words,
    update_word_vectors,
    word_map,
    word_neighbour_map,
    word_vectors,
)

__all__ = [
    "clean_corpus_tokens",
    "load_article_csv",
    "named_word_questions",
    "similar_words",
    "top_words",
    "update_word_vectors",
    "word_map",
    "word_neighbour_map",
    "word_vectors",
]
