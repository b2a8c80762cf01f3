"""Format-preserving encryption using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from collections.abc import Callable, Sequence
from hashlib import blake2b
from math import isqrt, prod

_ROUNDS = 10


class FeistelCipher:
    """A keyed permutation over finite domains. Set ``inverse`` to decrypt.

    A ``tweak`` identifies the value type, so that different types get independent permutations.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("The key must not be empty")
        self._key = blake2b(key).digest()
        self._inverse = inverse

    def number(
        self,
        value: int,
        domain_size: int,
        tweak: str,
        is_allowed: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Permute ``value`` within the allowed integers below ``domain_size``. It must itself be one of them."""
        radix = isqrt(domain_size - 1) + 1
        keyed_hash = blake2b(f"{tweak}/{domain_size}/".encode(), key=self._key)
        rounds, sign = (
            (range(_ROUNDS)[::-1], -1) if self._inverse else (range(_ROUNDS), 1)
        )
        while True:
            halves = list(divmod(value, radix))
            for round_index in rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(b"%d/%d" % (round_index, halves[1 - round_index % 2]))
                halves[round_index % 2] = (
                    halves[round_index % 2] + sign * int.from_bytes(round_hash.digest())
                ) % radix
            value = halves[0] * radix + halves[1]
            if value < domain_size and is_allowed(value):
                return value

    def symbols(
        self,
        symbols: Sequence,
        alphabets: Sequence[Sequence],
        tweak: str,
        is_allowed: Callable[[list], bool] = lambda _: True,
    ) -> list:
        """Permute ``symbols`` within the allowed sequences that take one symbol from each alphabet."""

        def unrank(value: int) -> list:
            decoded = []
            for alphabet in reversed(alphabets):
                value, index = divmod(value, len(alphabet))
                decoded.append(alphabet[index])
            return decoded[::-1]

        rank = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            rank = rank * len(alphabet) + alphabet.index(symbol)
        return unrank(
            self.number(
                rank,
                prod(map(len, alphabets)),
                tweak,
                lambda value: is_allowed(unrank(value)),
            )
        )
