"""Save and load models so they can be reused without retraining."""

import logging
import threading
from collections import defaultdict
from collections.abc import Callable
from typing import Protocol, TypeVar

from pyspark.sql import SparkSession

from starsift.sources import files

log = logging.getLogger(__name__)

SAVING = "saving"
SAVED = "saved"

# One lock per model folder, so concurrent jobs in an application train each model only once.
_training_locks = defaultdict(threading.Lock)


class Saveable(Protocol):
    def save(self, spark: SparkSession, folder: str) -> None: ...


Model = TypeVar("Model", bound=Saveable)
Loader = Callable[[SparkSession, str], Model]


def save_model(spark: SparkSession, model: Saveable, folder: str) -> None:
    """Save or overwrite a model, marking it as saved only after all its files are written."""
    files.write_text(spark, f"{folder}/_STATE", SAVING)
    model.save(spark, folder)
    files.write_text(spark, f"{folder}/_STATE", SAVED)


def is_saved(spark: SparkSession, folder: str) -> bool:
    return files.read_marker(spark, f"{folder}/_STATE") == SAVED


def load_model(spark: SparkSession, folder: str, load_fn: Loader[Model]) -> Model:
    if not is_saved(spark, folder):
        raise FileNotFoundError(f"{folder} holds no completely saved model")
    return load_fn(spark, folder)


def load_or_train(
    spark: SparkSession,
    folder: str | None,
    load_fn: Loader[Model],
    train_fn: Callable[[], Model],
) -> Model:
    """Load the model from the folder, training and saving it first if there is none.

    A saved model that cannot be read raises an error rather than being silently replaced.
    If ``folder`` is None, the model is trained but not saved.
    """
    if folder is None:
        return train_fn()
    with _training_locks[folder]:
        if is_saved(spark, folder):
            log.info("Using the model saved in %s", folder)
        else:
            log.info("Training a model for %s", folder)
            save_model(spark, train_fn(), folder)
    return load_model(spark, folder, load_fn)
