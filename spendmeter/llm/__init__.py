"""Operations on text corpora for language-model training data. Nothing else in the package imports this subpackage."""
