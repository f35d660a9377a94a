"""Default word lists for review text. Callers may pass their own."""

from __future__ import annotations

# English stop words removed from cleaned review text: the common NLTK English
# list without its entries that contain an apostrophe (cleaning deletes
# apostrophes first, so those entries could never match). 153 words.
STOP_WORDS = tuple("""
i me my myself we our ours ourselves you your yours yourself yourselves he him
his himself she her hers herself it its itself they them their theirs themselves
what which who whom this that these those am is are was were be been being have
has had having do does did doing a an the and but if or because as until while
of at by for with about against between into through during before after above
below to from up down in out on off over under again further then once here
there when where why how all any both each few more most other some such no nor
not only own same so than too very s t can will just don should now d ll m o re
ve y ain aren couldn didn doesn hadn hasn haven isn ma mightn mustn needn shan
shouldn wasn weren won wouldn
""".split())

# Product aspects and the terms that mention them, matched as substrings of
# the lowercased raw text. Order is the order aspects are reported in.
ASPECT_TERMS = (
    ("Quality", ("quality", "build", "material", "durable", "sturdy", "cheap", "flimsy")),
    ("Delivery", ("delivery", "shipping", "arrived", "package", "late", "fast", "delayed")),
    ("Price/Value", ("price", "value", "expensive", "cheap", "worth", "overpriced", "affordable")),
    ("Performance", ("performance", "speed", "fast", "slow", "lag", "works", "failed")),
    ("Support", ("support", "service", "customer", "refund", "return", "response", "help")),
    ("Design", ("design", "look", "color", "appearance", "size", "weight", "style")),
)

# Polarity words, counted once each among the distinct words of a review.
POSITIVE_WORDS = (
    "excellent", "amazing", "great", "good", "best", "perfect", "love", "outstanding",
    "superb", "brilliant", "fantastic", "smooth", "crisp", "impressive", "solid", "top",
)
NEGATIVE_WORDS = (
    "bad", "terrible", "poor", "worst", "broken", "slow", "issue", "problem", "defect",
    "disappointed", "horrible", "awful", "useless", "waste", "fail", "refund", "return",
)

# Complaint labels and their phrases, matched as substrings of the lowercased
# raw text. Order is the order labels are reported in.
COMPLAINT_PHRASES = (
    ("Quality Issue", ("quality issue", "poor quality", "bad quality", "cheap quality")),
    ("Delivery Issue", ("late delivery", "delayed", "not delivered", "wrong item")),
    ("Refund Issue", ("refund", "return", "money back", "replacement")),
    ("Performance", ("slow", "lag", "freeze", "crash", "doesn't work", "not working")),
    ("Support Issue", ("customer service", "no response", "support", "unhelpful")),
    ("Wrong Item", ("wrong color", "different from", "not as described", "color was")),
)
