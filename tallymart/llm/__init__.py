"""Text preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing
else in the library depends on this package.
"""

from tallymart.models import pickle_module_by_value

pickle_module_by_value(__name__)
