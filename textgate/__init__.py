"""textgate: screen Spark tables and streams against lists of blocked words and phrases.

Rows whose text, map values, nested struct/array fields or JSON string values contain a listed
term are flagged, gated into accepted/rejected outputs or quarantined; several lists can be
applied under a policy of scope, mode and priority; lists can be scored against labelled texts.
Everything is expressed as DataFrame transformations, so the same code runs in batch and in
Structured Streaming.
"""

__version__ = "0.1.0"
