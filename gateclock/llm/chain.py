"""Forward-backward inference in linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated, and the `opens` mask marks the start of each. `potentials` has a row of positive
label weights per position, and `transitions[a, b]` is the positive weight of label `b` following label `a`.
"""

import numpy as np

_LANE_LENGTH = 96


def _forward_messages(
    potentials: np.ndarray, opens: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position of each sequence, up to a scale factor.

    Positions are split into fixed-length lanes that are processed in lockstep for vectorization. Each lane starts from
    the preceding lane's output in the previous pass, until these boundary messages converge. The influence of earlier
    positions decays quickly, so this usually takes two passes.
    """
    num_positions, num_labels = potentials.shape
    padding = -num_positions % _LANE_LENGTH
    step_potentials = np.pad(
        potentials, ((0, padding), (0, 0)), constant_values=1
    ).reshape(-1, _LANE_LENGTH, num_labels)
    step_potentials = np.ascontiguousarray(step_potentials.transpose(1, 2, 0))
    reset_masks = np.ascontiguousarray(
        np.pad(opens, (0, padding)).reshape(-1, _LANE_LENGTH).T
    )
    messages = np.empty_like(step_potentials)
    lane_inputs = np.ones_like(step_potentials[0])
    for _ in range(step_potentials.shape[2]):
        message = lane_inputs.copy()
        for step, (potential, reset_mask) in enumerate(
            zip(step_potentials, reset_masks)
        ):
            np.copyto(message, 1, where=reset_mask)
            messages[step] = message
            message *= potential
            message = transitions.T @ (message / message.sum(axis=0))
        prev_inputs = lane_inputs
        lane_inputs = np.roll(message, 1, axis=1)
        if np.allclose(prev_inputs, lane_inputs, rtol=1e-6, atol=0):
            break
    return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_positions]


def _forward_backward(
    potentials: np.ndarray, opens: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    end_mask = np.roll(opens, -1)
    forward = _forward_messages(potentials, opens, transitions) * potentials
    return (
        forward,
        _forward_messages(potentials[::-1], end_mask[::-1], transitions.T)[::-1],
    )


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / (weights @ np.ones((weights.shape[1], 1), weights.dtype))


def marginals(
    potentials: np.ndarray, opens: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the marginal probability of each label at each position, given its whole sequence."""
    forward, backward = _forward_backward(potentials, opens, transitions)
    return _normalize_rows(forward * backward)


def expectations(
    potentials: np.ndarray, opens: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `marginals` and the expected count of each transition."""
    forward, backward = _forward_backward(potentials, opens, transitions)
    non_start_indices = np.flatnonzero(~opens)
    from_weights = forward[non_start_indices - 1]
    to_weights = (potentials * backward)[non_start_indices]
    normalizers = (from_weights @ transitions * to_weights).sum(axis=1, keepdims=True)
    return (
        _normalize_rows(forward * backward),
        (from_weights / normalizers).T @ to_weights * transitions,
    )
