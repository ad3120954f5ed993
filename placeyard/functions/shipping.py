"""Ship Python helpers to executors with the functions that use them.

UDF bodies defined in this package are pickled by value, so executors run them without the
package being installed on their Python path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
