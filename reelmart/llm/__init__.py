"""Operators that turn raw documents, web pages and chat logs into training data.

All operators follow the same conventions. Null text is treated as empty. Other columns pass
through, and output columns overwrite input columns of the same name. Empty input gives empty output.
"""

from reelmart.session import register_pickle_by_value

register_pickle_by_value(__name__)
