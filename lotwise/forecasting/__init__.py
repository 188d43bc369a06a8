"""Lead time, low yield and demand models. Each is trained on data before a cutoff date and evaluated on the rest."""
