"""The jobs as lazy DataFrame plans: availability, usage series, typed readings."""
