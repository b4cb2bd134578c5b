"""Models trained on change history to predict changes and detect anomalous updates and reissued keys."""
