"""SentencePiece encoding (via suffix-array matching) and decoding. See ``codec`` for the DataFrame operators."""
