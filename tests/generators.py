"""A made-up generator for tests: it answers each prompt with a digest of it."""

import hashlib

from schemefit.functions.text import TURN_END


class DigestGenerator:
    """A deterministic generator.

    It answers each prompt with ``"\\n stub:" + md5_hex(prompt) + " \\n<|im_end|>ignored"``:
    text to strip, a stop marker and trailing text, like a real chat model's raw output.  It
    makes no eligibility claim.  Prompts longer than ``context_chars`` raise, the way a model
    rejects a prompt over its context.
    """

    def __init__(self, context_chars: int | None = None):
        self.context_chars = context_chars

    def __call__(self):
        limit = self.context_chars

        def fn(prompts, max_tokens, stop):
            out = []
            for p in prompts:
                if p is None:
                    raise ValueError("prompt is NULL")
                if limit is not None and len(p) > limit:
                    raise ValueError("prompt exceeds the model context")
                out.append("\n stub:" + hashlib.md5(p.encode("utf-8")).hexdigest() + f" \n{TURN_END}ignored")
            return out

        return fn
