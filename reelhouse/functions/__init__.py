"""Column-level building blocks shared by the operators (all JVM-side expressions,
except the vectorised label formatter in :mod:`reelhouse.functions.labels`)."""
