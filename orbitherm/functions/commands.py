"""Split a command string into its four-character group prefix and its command name."""

GROUP_LENGTH = 4


def command_group(subsystem: str) -> str:
    """Extract the first four code points, or the whole string if it is shorter."""
    return f"substring({subsystem}, 1, {GROUP_LENGTH})"


def command_name(subsystem: str) -> str:
    """Extract the text after the group prefix, or an empty string if there is none."""
    return f"substring({subsystem}, {GROUP_LENGTH + 1})"
