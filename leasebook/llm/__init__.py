"""Jobs that prepare documents as language-model training data.

Every operator takes and returns DataFrames of documents (doc_id, text, ...). Functions
that run inside Python workers are shipped with the tasks, so workers need not have the
library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
