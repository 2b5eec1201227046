"""The sales warehouse declared on top of the generic operators: specs, loads and replays."""
