"""A model plugin for fault injection in tests."""


class FaultyPlugin:
    """Simulate the fault named in the weights file, or return the target column with that name."""

    def load(self, weights):
        self.fault = weights.read().decode()

    def predict(self, targets):
        n_rows = len(targets)
        predictions_by_fault = {
            "short": [1.0] * (n_rows - 1),
            "nan": [float("nan")] * n_rows,
            "words": ["many"] * n_rows,
            "by position": list(range(n_rows)),
        }
        return (
            predictions_by_fault[self.fault]
            if self.fault in predictions_by_fault
            else targets[self.fault]
        )
