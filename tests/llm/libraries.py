"""Reference encoders from the upstream tokenizer libraries, used to verify token IDs."""

import sentencepiece
import tokenizers

from pagemill.llm.tokenizer import tokenizer_path


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
