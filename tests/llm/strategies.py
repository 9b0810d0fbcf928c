"""Hypothesis strategies and synthetic texts for tokenizer tests."""

from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS

_TEXT_FRAGMENTS = [
    *"' ' ' s t re ve m ll d r l e . , the ing <|endoftext|>".split(),
    " ",
    " ",
    "\n",
]
_text_fragment = st.one_of(
    st.sampled_from(_TEXT_FRAGMENTS),
    st.sampled_from(sorted(set("".join(EDGE_CASE_TEXTS)))),
    st.text(st.characters(codec="utf-8"), max_size=3),
    st.builds(str.__mul__, st.text("aehnot-!", max_size=5), st.integers(1, 150)),
)
texts = st.lists(_text_fragment, max_size=25).map("".join)

# Every code point through the combining marks block, next to a letter, punctuation and a space.
LOW_CODE_POINT_TEXTS = [f"a{c}b .{c}. {c}{c}  '{c} {c}" for c in map(chr, range(0x370))]
