"""Operations of a training-data pipeline over text corpora: each module is one operation."""
