"""DataFrame -> DataFrame operators: features, documents, search, sampling and the model."""
