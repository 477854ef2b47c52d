"""Operations for preparing language-model training data: deduplication, filters, packing, archives.

Python functions of this package travel to the workers by value, so a cluster
needs no installed copy of it.
"""

from pyspark import cloudpickle

import archivist

cloudpickle.register_pickle_by_value(archivist)
