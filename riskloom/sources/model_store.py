"""Versioned storage for fitted models. An interrupted save leaves the previous model loadable."""

from pyspark.ml import PipelineModel

from riskloom.sources.versions import VersionProperties, VersionedFolder


class ModelStore(VersionedFolder):
    """Stores the latest model, including its feature encoding, in MLlib's native format."""

    def save(
        self, model: PipelineModel, marks: VersionProperties | None = None
    ) -> None:
        self.replace(lambda folder: model.save(folder.path), marks)

    def load(self) -> PipelineModel:
        return PipelineModel.load(self.current().path)
